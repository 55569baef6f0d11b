"""Judge URLs by host and path rules with a sorted sweep over nested intervals.

A rule names a host and a path prefix and fits that host, its subdomains and
every path below the prefix.  Written with its host labels reversed, such as
``net.example/en/``, a rule is a prefix, and the keys that start with it form
one interval of the sorted key order.  Each URL is keyed once per domain level
that any rule uses.  Keys are dealt by range; a rule goes to every range its
interval reaches.  Inside a range one pass in key order keeps a stack of the
rules whose interval is open, and the top of the stack is the longest match.

Both sides may be large: neither is broadcast or collected.  Equal URLs are
judged once, so a URL that fills a third of the table costs one key.

Defined results: a NULL URL, or one without ``://``, has an empty host and
path, fits no rule and gets the default verdict.  Repeated rows stay repeated.
Of two rules for the same host and path, ``block`` wins.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _key_bounds(keys: DataFrame, keys_per_range: int) -> list[str]:
    """Keys that cut the key order into ranges of about ``keys_per_range`` distinct keys.

    They come from the keys with the least hashes: a uniform sample of 32 keys per
    range, the same on every run.
    """
    ranges = math.ceil(keys.count() / keys_per_range)
    if ranges <= 1:
        return []
    sample = keys.orderBy(F.xxhash64("key"), "key").limit(32 * ranges).collect()
    ordered = sorted(r.key for r in sample)
    return sorted({ordered[len(ordered) * i // ranges] for i in range(1, ranges)})


def _sweep(events: pd.DataFrame) -> pd.DataFrame:
    """Match the URL keys of one range to the innermost open rule."""
    events = events.sort_values(["key", "is_url"], kind="stable")
    open_rules: list[tuple[str, str, str]] = []
    out = []
    for key, is_url, host, path, verdict in zip(
        events["key"], events["is_url"], events["host"], events["path"], events["verdict"]
    ):
        while open_rules and not key.startswith(open_rules[-1][0]):
            open_rules.pop()
        if not is_url:
            open_rules.append((key, host + path, verdict))
        elif open_rules:
            out.append((host, path, open_rules[-1][1], open_rules[-1][2]))
    return pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    keys_per_range: int = 100_000,
) -> DataFrame:
    """``pages`` without columns named like the results, plus host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).
    """
    host, path = url_host_and_path(F.col(url))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = pages.withColumns({"__host": host, "__path": path}).select(
        *[F.col(f"`{c}`") for c in kept], F.col("__host").alias("host"), F.col("__path").alias("path")
    )
    rules = rules.where("host IS NOT NULL").groupBy(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path")
    ).agg(F.max("verdict").alias("verdict"))
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0

    labels = F.reverse(F.split("host", r"\."))
    keys = (
        parsed.where("host <> ''").select("host", "path").distinct()
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1))))))
        .select(F.concat(F.array_join(F.slice(labels, 1, F.col("level")), "."), "path").alias("key"), "host", "path")
    )
    bounds = _key_bounds(keys.select("key").distinct(), keys_per_range)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            first = [bisect_right(bounds, k) for k in rows["key"]]
            last = [
                f if u else bisect_right(bounds, k + "\U0010ffff")
                for f, k, u in zip(first, rows["key"], rows["is_url"])
            ]
            rows["range"] = [list(range(f, t + 1)) for f, t in zip(first, last)]
            yield rows.explode("range").astype({"range": "int32"})

    events = keys.select("key", F.lit(True).alias("is_url"), "host", "path", F.lit("").alias("verdict")).unionByName(
        rules.select(F.concat(_reversed_host(F.col("host")), "path").alias("key"), F.lit(False).alias("is_url"),
                     "host", "path", "verdict")
    )
    dealt = events.mapInPandas(deal, "key string, is_url boolean, host string, path string, verdict string, range int")
    matches = dealt.groupBy("range").applyInPandas(_sweep, "host string, path string, rule string, verdict string")
    best = matches.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best")
    )
    return parsed.join(best, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in kept], "host", "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
