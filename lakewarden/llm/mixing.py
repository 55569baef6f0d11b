"""Mix documents of overlapping sources so that every source gets the words it is meant to have.

1. Documents that belong to the same sources form one pattern.  Only the
   patterns' word totals reach the driver, one number for each.
2. A minimum-cost flow routes each pattern's words to the quotas of its sources.
   A pattern's second copy costs more than its first, its third more than its
   second, so words are repeated only where a quota cannot be met without.
3. Each pattern's share is taken as whole documents: so many copies of all of
   them, and one more of those that come first in a seeded order.  The order is cut
   into parts by ranges of a hash; only the part in which the share ends is looked
   at row by row, so a pattern that holds most documents is no task of its own.

Defined results: NULL and empty texts have size 0 and are never taken.  Repeated
rows count and are taken one by one.  A NULL source is a source like any other,
and an empty table gives no rows.  The same rows give the same mix in every run.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.session import new_run_folder

WORD = r"[^\x20\x09-\x0D]+"


def target_words(sizes: Mapping[str, int], weights: Mapping[str, float], share: float = 1.0, most: float = 2.0) -> dict[str, float]:
    """Divide ``share`` of all words among the sources by weight, none above ``most`` times its own size.

    What a full source cannot take goes to the others, again by weight.
    """
    left, sharing, targets = share * sum(sizes.values()), set(sizes), {}
    while sharing:
        unit = left / math.fsum(weights[s] for s in sharing)
        full = [s for s in sharing if weights[s] * unit > most * sizes[s]]
        for s in full or sharing:
            targets[s] = most * sizes[s] if full else weights[s] * unit
        if not full:
            break
        sharing -= set(full)
        left = share * sum(sizes.values()) - math.fsum(targets.values())
    return targets


def route_words(sizes: Mapping[tuple, int], quotas: Mapping[str, int], copies: int = 2) -> dict[tuple, int]:
    """Words to take of each pattern (a tuple of sources) so that the quotas are met at the least cost.

    The n-th copy of any pattern costs the same, and more than the one before.  So the
    cheapest flow opens first copies, fills them as far as quotas allow, then opens second
    ones.  A path may take words from a source that has another way to meet its quota.
    """
    members = {s: [p for p in sizes if s in p] for s in quotas}
    routed = {p: dict.fromkeys(p, 0) for p in sizes}
    left, taken = dict(quotas), dict.fromkeys(sizes, 0)
    for copy in range(1, copies + 1):
        while True:
            came_from = {s: None for s, words in left.items() if words > 0}
            open_sources, end = deque(came_from), None
            seen = set()
            while open_sources and end is None:
                source = open_sources.popleft()
                for pattern in members[source]:
                    if pattern in seen:
                        continue
                    seen.add(pattern)
                    if taken[pattern] < copy * sizes[pattern]:
                        end = (source, pattern)
                        break
                    for other, words in routed[pattern].items():
                        if words > 0 and other not in came_from:
                            came_from[other] = (source, pattern)
                            open_sources.append(other)
            if end is None:
                break
            path = [end]
            while came_from[path[-1][0]]:
                path.append(came_from[path[-1][0]])
            # Every step but the last takes the pattern's words from the next step's source.
            words = min(copy * sizes[end[1]] - taken[end[1]], left[path[-1][0]],
                        *(routed[pattern][giver] for (giver, _), (_, pattern) in zip(path, path[1:])))
            for (giver, _), (_, pattern) in zip(path, path[1:]):
                routed[pattern][giver] -= words
            for source, pattern in path:
                routed[pattern][source] += words
            taken[end[1]] += words
            left[path[-1][0]] -= words
    return taken


def sized_documents(docs: DataFrame, sources: str, id_col: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """doc_id, sources (an array), size in words and place in the seeded order, stored in the shared folder."""
    path = new_run_folder(docs.sparkSession, "sized")
    docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.array_sort(F.array_distinct(sources)).alias("sources"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col, text, F.lit(seed)).alias("order"),
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _fill(part: pd.DataFrame) -> pd.DataFrame:
    """Take documents in the seeded order, each that still fits, then exchange two if that brings the sum nearer."""
    part = part.sort_values(["order", "doc_id", "row"])
    sizes, left = part["size"].to_numpy(), int(part["rest"].iloc[0])
    more = np.zeros(len(part), np.int64)
    for i, size in enumerate(sizes):
        more[i] = size <= left
        left -= size * more[i]
    passed, taken = np.flatnonzero(more == 0), np.flatnonzero(more)
    if left and len(passed):
        # Giving back nothing counts as a document of size 0.
        taken = np.append(taken[np.argsort(sizes[taken], kind="stable")], -1)
        given = np.roll(np.append(sizes[taken[:-1]], 0), 1)
        taken = np.roll(taken, 1)
        at = np.searchsorted(given, sizes[passed] - left).clip(1, len(given)) - 1
        pairs = [(abs(left - sizes[j] + given[i]), i, j) for j, k in zip(passed, at) for i in (k, min(k + 1, len(given) - 1))]
        off, i, j = min(pairs)
        if off < left:
            more[j] = 1
            if taken[i] >= 0:
                more[taken[i]] = 0
    return part.assign(more=more)


def mix_sources(sized: DataFrame, quotas: Mapping[str, int], copies: int = 2, rows_per_part: int = 100_000) -> DataFrame:
    """Rows of ``sized_documents`` with ``taken``, the words the mix takes of each, repeats counted."""
    spark = sized.sparkSession
    patterns = sized.groupBy("sources").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {tuple(p["sources"]): p["size"] for p in patterns}
    words = route_words(sizes, quotas, copies)
    plan = spark.createDataFrame(
        [(list(p), words[p] // n if n else 0, words[p] % n if n else 0) for p, n in sizes.items()],
        T.StructType([sized.schema["sources"], T.StructField("whole", T.LongType()), T.StructField("rest", T.LongType())]),
    )
    parts = max(1, math.ceil(sum(p["rows"] for p in patterns) / rows_per_part))
    part = F.least(F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * parts), F.lit(parts - 1)).alias("part")
    rows = sized.select("*", part)
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("part")) - F.col("words")
    in_parts = rows.groupBy("sources", "part").agg(F.sum("size").alias("words")).withColumn("before", before).join(plan, "sources")
    placed = rows.join(in_parts.withColumn("rest", F.col("rest") - F.col("before")), ["sources", "part"])
    ends_here = (F.col("rest") > 0) & (F.col("rest") < F.col("words"))
    taken = lambda more: (F.col("size") * (F.col("whole") + more)).alias("taken")
    all_or_none = placed.where(~ends_here).select("doc_id", "sources", "size", taken((F.col("rest") > 0).cast("int")))
    result = T.StructType([*(f for f in placed.schema if f.name in ("doc_id", "sources", "size", "whole")), T.StructField("more", T.LongType())])
    some = placed.where(ends_here).groupBy("sources", "part").applyInPandas(lambda part: _fill(part)[result.names], result)
    return all_or_none.unionByName(some.select("doc_id", "sources", "size", taken(F.col("more"))))
