"""Deal rows to shards as one uniform shuffle with exact shard sizes.

Shuffling rows by drawing a shard for each would leave shards of uneven size.
Here the counts are drawn first: how many rows each source block sends to each
shard follows the multivariate hypergeometric distribution that a uniform
permutation of all rows would give, with every shard's total fixed.  Each block
then orders its rows at random and deals them out by those counts, and each
shard orders what it received at random again.

Only that matrix, blocks times shards, is drawn on the driver.  Rows move as an
id, a size and a checksum through DataFrame operations.  All random orders come
from hashes of the rows and a seed, so a repeated task deals the same way.

Defined results: NULL texts have no bytes and checksum 0.  Repeated rows are
dealt one by one.  With fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls, taken from ``good + bad`` without replacement, are good.

    Inverts the distribution from its mode outwards, so large counts need steps in
    proportion to the standard deviation only.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    at_mode = math.exp(choose(good, mode) + choose(bad, drawn - mode) - choose(good + bad, drawn))
    left = rng.random() - at_mode
    down, up, below, above = at_mode, at_mode, mode, mode
    while left > 0 and (below > low or above < high):
        if above < high:
            up *= (good - above) * (drawn - above) / ((above + 1) * (bad - drawn + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (bad - drawn + below) / ((good - below + 1) * (drawn - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
        if up + down < 1e-18:
            break
    return mode


def communication_matrix(block_rows: dict[int, int], shards: int, seed: int) -> dict[int, list[int]]:
    """Per block, the running totals of rows it sends to shards 0, 1, ...

    Shard sizes differ by at most one row.
    """
    rng, total = random.Random(seed), sum(block_rows.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = {}
    for block, rows in sorted(block_rows.items()):
        rest, sent, upto = sum(room), 0, []
        for s in range(shards):
            n = hypergeometric(rng, room[s], rest - room[s], rows - sent)
            rest -= room[s]
            room[s] -= n
            sent += n
            upto.append(sent)
        matrix[block] = upto
    return matrix


def shuffle_to_shards(
    docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text: str = "text", rows_per_block: int = 100_000
) -> DataFrame:
    """doc_id, size (text bytes plus 16), text_crc32, shard and the row's slot in its shard."""
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    blocks = max(1, math.ceil(docs.count() / rows_per_block))
    block_of = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).cast("int")
    counts = docs.select(F.col(id_col).alias("doc_id")).groupBy(block_of.alias("block")).count().collect()
    matrix = communication_matrix({r.block: r["count"] for r in counts}, shards, seed)
    dealt = spark.createDataFrame(list(matrix.items()), "block int, upto array<long>")

    ties = ("doc_id", "size", "text_crc32")
    within_block = W.partitionBy("block").orderBy(F.xxhash64("doc_id", F.lit(seed), F.lit("deal")), *ties)
    placed = (
        rows.withColumn("block", block_of)
        .withColumn("nth", F.row_number().over(within_block))
        .join(F.broadcast(dealt), "block")
        .withColumn("shard", F.size(F.filter("upto", lambda n: n < F.col("nth"))))
    )
    # A shard's random order is the order of the rows' second hash. Cut by the hash's range,
    # it is numbered in parts, each starting after the rows of the parts before it.
    order = F.xxhash64("doc_id", F.lit(seed), F.lit("order"))
    placed = placed.withColumn("order", order).withColumn(
        "part", F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * blocks).cast("int")
    )
    sizes = placed.groupBy("shard", "part").count().withColumn(
        "before", F.sum("count").over(W.partitionBy("shard").orderBy("part")) - F.col("count")
    ).drop("count")
    within_part = W.partitionBy("shard", "part").orderBy("order", *ties)
    return (
        placed.withColumn("nth", F.row_number().over(within_part))
        .join(sizes, ["shard", "part"])
        .select(*ties, "shard", (F.col("before") + F.col("nth") - 1).alias("slot"))
    )
