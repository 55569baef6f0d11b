"""Document quality as a ledger of rule outcomes.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that a policy, a named set of rules, is applied
by a bitwise test without reading the texts again.  ``ablation`` tells from the
same bits how many documents each rule of a policy removes by itself.

Defined results: NULL and empty texts measure 0 everywhere and fail
``few_words``.  Rules on shares ignore texts without words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES, SYMBOLS = b"\t\n\x0b\x0c\r ", b"#*$%&|<>"
WINDOW = 8

#: Bit of each rule, and the condition on the measurements that fails it.
RULES = {
    "few_words": (0, "n_words < 20"),
    "repeated_phrases": (1, "100 * n_repeat_words > 30 * n_words"),
    "symbols": (2, "10 * n_symbols > n_words AND n_words > 0"),
    "repeated_lines": (3, "2 * n_dup_lines > n_lines AND n_lines > 1"),
    "long_words": (4, "word_chars > 20 * n_words"),
    "short_words": (5, "word_chars < 2 * n_words"),
}
#: Rules that each version of the policy enforces.
POLICIES = {
    1: ("few_words", "repeated_phrases"),
    2: ("few_words", "repeated_phrases", "symbols", "repeated_lines", "long_words", "short_words"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    windows = {int(i): tuple(words[i : i + WINDOW]) for i in starts}
    seen = Counter(windows.values())
    edges = np.zeros(len(words) + 1, np.int64)
    for i, window in windows.items():
        if seen[window] > 1:
            edges[i] += 1
            edges[i + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, every measurement and ``failures``, a bit for each rule the document fails."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           *(T.StructField(name, T.LongType()) for name in MEASURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t.as_py()) for t in batch.column(1)]
            columns = zip(*found) if found else [()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=schema.names)

    measured = docs.select(F.col(id_col), F.coalesce(text, F.lit(""))).mapInArrow(run, schema)
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, fails in RULES.values()]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(version: int) -> int:
    return sum(1 << RULES[name][0] for name in POLICIES[version])


def passes(version: int) -> Column:
    """Whether a ledger row's failures leave it within the policy of that version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    mask = policy_mask(version)
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    counts = ledger.groupBy(failed.alias("failed")).count()  # one row per combination of failed rules
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << RULES[name][0]).cast("long").alias("bit")) for name in POLICIES[version]]
    return (
        counts.withColumn("r", F.explode(F.array(*rules)))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )
