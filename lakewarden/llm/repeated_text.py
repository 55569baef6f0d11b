"""Remove text that repeats earlier text, by doubling the length that is compared.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier, in a
document with a smaller id or sooner in the same one, is removed.

Comparing all suffixes of all documents would move every byte many times over, so
positions leave as soon as what follows them is known to be unique:

1. Of equal documents only the first is searched.
2. Each ``LENGTH``-byte string is anchored at one of its ``SEED``-byte parts, the
   one with the least hash, so equal strings have equal anchors.  Spark groups the
   anchors; those whose bytes occur once leave.
3. The stretches of text around the other anchors are ranked as a whole: a
   stretch that equals an earlier one repeats in full.
4. In the stretches that are left, positions are ranked by 2, 4, 8, ... bytes,
   each rank made from the two before it, up to ``LENGTH``; of equal positions
   all but the earliest repeat.

Unique texts are stored once, bucketed by id, so the steps that need them again
join without moving them.

Defined results: NULL and empty texts have nothing to remove; nor do texts
shorter than ``LENGTH``.  Rows that repeat an id and a text share one result.
Ids are whole numbers; of rows with one id but different texts the one with the
lesser hash counts as the earlier.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.session import new_run_folder, remove_own_folder, shuffles_released

LENGTH, SEED = 100, 32
#: Positions handled at once in a long text.
PIECE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rank of two neighbouring strings from the ranks of each."""
    mixed = (left ^ (left >> np.uint64(32))) * _MIX + right
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit rank of the ``length`` bytes from each position, built by doubling."""
    rank, size, out, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    n = len(data) - length + 1
    while True:
        if length & size:
            part = rank[done : done + n]
            out = part if out is None else _joined(out, part)
            done += size
        if done == length:
            return out
        rank = _joined(rank[:-size], rank[size:])
        size *= 2


def anchored_stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed rank, first start and last start of each run of strings with one anchor.

    Seed ranks have 48 bits: two seeds with one rank cost a comparison, not a wrong result.
    """
    parts = []
    for low in range(0, len(data) - LENGTH + 1, PIECE):
        piece = data[low : low + PIECE + LENGTH - 1]
        seeds = ranks(piece, SEED)
        # The position in the low bits makes the leftmost of equal seeds the least.
        least = (seeds & ~np.uint64(2 * PIECE - 1)) | np.arange(len(seeds), dtype=np.uint64)
        window, size = LENGTH - SEED + 1, 1
        while 2 * size <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = window - size
        least = np.minimum(least[: len(least) - rest], least[rest:])
        anchor = (least & np.uint64(2 * PIECE - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.concatenate([first[1:], [len(anchor)]]) - 1
        at = anchor[first]
        parts.append(((seeds[at] >> np.uint64(16)).view(np.int64), first + low, last + low))
    return tuple(np.concatenate(c) for c in zip(*parts))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's seeds: once, or twice if the text holds the seed at several anchors."""
    for batch in batches:
        seeds, rows = [], []
        for i, text in enumerate(batch.column(1)):
            found, many = np.unique(anchored_stretches(np.frombuffer(text.as_buffer(), np.uint8))[0], return_counts=True)
            seeds += [found, found[many > 1]]
            rows.append(np.full(len(found) + int((many > 1).sum()), i))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(seeds))], names=["id", "seed"]
            )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text whose seeds also occur elsewhere."""
    for batch in batches:
        for i in range(batch.num_rows):
            data = np.frombuffer(batch.column(2)[i].as_buffer(), np.uint8)
            seed, first, last = anchored_stretches(data)
            kept = np.flatnonzero(np.isin(seed, batch.column(3)[i].values.to_numpy()))
            text = data.tobytes()
            parts = [text[a : b + LENGTH] for a, b in zip(first[kept], last[kept])]
            same = pa.array(np.full(len(kept), i))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(same), batch.column(1).take(same), pa.array(seed[kept]), pa.array(first[kept]),
                 pa.array(parts, pa.binary())],
                names=["id", "hash", "seed", "start", "part"],
            )


def _repeated_starts(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of positions whose next ``LENGTH`` bytes occur earlier among these stretches."""
    rows = rows.drop_duplicates(["id", "hash", "start"]).sort_values(["id", "hash", "start"], kind="stable")
    sizes = rows["part"].map(len).to_numpy()
    begins = np.cumsum(sizes) - sizes
    rank = ranks(np.frombuffer(b"".join(rows["part"]), np.uint8), LENGTH)
    many = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), many)
    within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    rank = rank[begins[row] + within]
    order = np.argsort(rank, kind="stable")  # positions are in order of document and start
    again = np.zeros(len(rank), bool)
    again[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    edge = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    cuts = np.unique(np.concatenate([begin, np.flatnonzero(again & (within == 0))]))
    ends = np.unique(np.concatenate([end, np.flatnonzero(again & (within == many[row] - 1))]))
    picked = rows.iloc[row[cuts]]
    start = picked["start"].to_numpy()
    return pd.DataFrame({"id": picked["id"], "hash": picked["hash"], "begin": start + within[cuts], "end": start + within[ends] + LENGTH})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the ranges from each text; count bytes and runs removed and digest the rest."""
    for batch in batches:
        removed, runs, kept = [], [], []
        for own, text, ranges in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3))):
            rest, at, n, spans = [], 0, 0, 0
            reach = -1
            for begin, end in sorted((r["begin"], r["end"]) for r in ranges if r["hash"] == own):
                if begin > reach:
                    spans += 1
                    rest.append(text[max(at, 0) : begin])
                    n += end - begin
                    reach = end
                elif end > reach:
                    n += end - reach
                    reach = end
                at = reach
            rest.append(text[at:])
            removed.append(n)
            runs.append(spans)
            kept.append(b"".join(rest))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            names=["id", "hash", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, with ``keep_text``, the kept bytes."""
    with shuffles_released(docs.sparkSession):
        return _without_repeats(docs, id_col, text, keep_text)


def _without_repeats(docs: DataFrame, id_col: str, text: str, keep_text: bool) -> DataFrame:
    spark, run = docs.sparkSession, new_run_folder(docs.sparkSession, "repeated-text")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("text")
    ).withColumn("hash", F.xxhash64("text"))
    sizes = texts.select("id", "hash", F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    sizes.write.parquet(f"{run}/sizes")
    sizes = spark.read.parquet(f"{run}/sizes")
    firsts = sizes.groupBy("hash").agg(F.min("id").alias("first_id"))

    # One exchange of the texts: everything after it joins on the id and finds them in place.
    table = f"unique_texts_{uuid.uuid4().hex}"
    # Spark deals a bucketed table out anew if it has fewer buckets than an exchange has partitions.
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / 64_000_000))
    searched = firsts.where("first_id IS NOT NULL").select(F.col("first_id").alias("id"), F.col("hash").alias("first_hash"))
    searched = searched.groupBy("id").agg(F.collect_set("first_hash").alias("hashes"))
    (texts.where(F.octet_length("text") >= LENGTH).repartition(buckets, "id").join(searched.repartition(buckets, "id"), "id")
     .where(F.array_contains("hashes", F.col("hash"))).select("id", "hash", "text")
     .write.option("path", f"{run}/texts").option("compression", "zstd").bucketBy(buckets, "id").saveAsTable(table))
    unique = spark.table(table)

    (unique.select("id", "text").mapInArrow(_seeds, "id long, seed long")
     .write.option("compression", "zstd").parquet(f"{run}/seeds"))
    seeds = spark.read.parquet(f"{run}/seeds")
    shared = seeds.groupBy("seed").count().where("count > 1").select("seed")
    wanted = seeds.join(shared, "seed", "left_semi").groupBy("id").agg(F.collect_set("seed").alias("seeds"))
    wanted.write.parquet(f"{run}/wanted")
    remove_own_folder(spark, f"{run}/seeds")
    (unique.join(spark.read.parquet(f"{run}/wanted"), "id").select("id", "hash", "text", "seeds")
     .mapInArrow(_stretches, "id long, hash long, seed long, start long, part binary")
     .withColumn("rank", F.xxhash64("part")).write.option("compression", "zstd").parquet(f"{run}/stretches"))
    stretches = spark.read.parquet(f"{run}/stretches")

    place = F.struct("id", "hash", "start")
    earliest = stretches.groupBy("seed", "rank").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = (
        stretches.select("seed", "rank", "id", "hash", "start", F.octet_length("part").alias("size"))
        .join(earliest.where("n > 1"), ["seed", "rank"]).where(place != F.col("first"))
        .select("id", "hash", F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end"))
    )
    # Stored one after the other, so that the exchanges of both are never on disk together.
    copies.write.parquet(f"{run}/copies")
    # Strings with one anchor differ, so only seeds with several distinct stretches hold more repeats.
    rivals = earliest.groupBy("seed").count().where("count > 1").select("seed")
    units = max(1, math.ceil(stretches.count() / 10_000))
    firsts_of_rivals = earliest.join(rivals, "seed", "left_semi").select("first.*")
    parts = (
        stretches.join(firsts_of_rivals, ["id", "hash", "start"], "left_semi")
        .select(F.pmod("seed", F.lit(units)).alias("unit"), "id", "hash", "start", "part")
    )
    partly = parts.groupBy("unit").applyInPandas(_repeated_starts, "id long, hash long, begin long, end long")
    partly.write.parquet(f"{run}/parts")
    ranges = spark.read.parquet(f"{run}/copies", f"{run}/parts").groupBy("id").agg(F.collect_list(F.struct("hash", "begin", "end")).alias("ranges"))
    cut = (
        unique.join(ranges, "id").select("id", "hash", "text", "ranges")
        .mapInArrow(_cut, "id long, hash long, n_removed long, n_spans long, kept binary")
        .withColumn("kept_sha256", F.sha2("kept", 256))
    )
    (cut if keep_text else cut.drop("kept")).write.parquet(f"{run}/cut")
    spark.sql(f"DROP TABLE {table}")  # leaves the files
    for step in ("texts", "wanted", "stretches", "copies", "parts"):
        remove_own_folder(spark, f"{run}/{step}")
    cut = spark.read.parquet(f"{run}/cut").dropDuplicates(["id", "hash"])

    rows = texts if keep_text else sizes
    rows = (rows.withColumns({"n_bytes": F.octet_length("text"), "sha": F.sha2("text", 256)}) if keep_text else rows)
    copy = (F.col("n_bytes") >= LENGTH) & ~F.col("id").eqNullSafe(F.col("first_id"))
    nothing = F.sha2(F.lit(b""), 256)
    rows = rows.join(firsts, "hash").join(cut, ["id", "hash"], "left")
    out = [
        F.col("id").alias(id_col), F.col("n_bytes").cast("long").alias("n_bytes"),
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, nothing).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
    ]
    if keep_text:
        out.append(F.when(copy, F.lit(b"")).otherwise(F.coalesce("kept", "text")).alias("kept"))
    return rows.select(out)
