"""Join documents whose word five-grams overlap, with a forest of MinHash prefixes.

1. A document becomes the set of its word five-grams.  Equal sets are one node
   from here on, so thousands of copies cost one comparison.
2. Each set gets a signature of MinHash values, and every tree of the forest
   reads them in an order of its own.  Spark sorts these labels, tree by tree,
   so sets that share a prefix stand side by side.
3. Matched prefixes start at ``MAX_DEPTH`` values and are shortened level by
   level until two sets of the similarity sought share one in some tree with the
   target recall.  Trees share values; the recall is computed with that in mind.
4. Sets that meet, directly or through others, are a family, and its sets are
   compared exactly.  In a large family the distance of every set to the grams
   that most of the family has settles most pairs: two sets near to it must be
   linked, a near and a far one can't be.  Only chunks that this leaves open are
   compared, each two by a task of their own, which returns sums and a spanning
   tree of the links, never the pairs.

Words are runs of letters, digits and underscores, in lower case.

Defined results: a document of fewer than five words is one gram; documents
without words, NULL ones included, have no links and are a class by themselves.
Repeated rows are copies of each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.operators.components import connected_components
from lakewarden.session import new_run_folder

VALUES, TREES, MAX_DEPTH = 128, 32, 8
#: Distances are kept in steps of this share of the greatest distance that links two sets.
STEPS = 10
_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_grams(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit codes of the text's word ``size``-grams."""
    words = _WORD.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(codes))
    grams = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        grams = (grams ^ codes[k : k + len(grams)]) * _MIX
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


class Forest:
    """Labels of a set: for every tree, its signature's values in the tree's order."""

    def __init__(self) -> None:
        rng = np.random.default_rng(1)
        self.factors = rng.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # Trees cut from one permutation have no value in common.
        turns = -(-TREES * MAX_DEPTH // VALUES)
        self.order = np.concatenate([rng.permutation(VALUES).reshape(-1, MAX_DEPTH) for _ in range(turns)])[:TREES]

    def labels(self, grams: np.ndarray) -> np.ndarray:
        """A row of ``MAX_DEPTH`` 16-bit values per tree."""
        least = np.full(VALUES, np.iinfo(np.uint64).max)
        for at in range(0, len(grams), 2048):
            least = np.minimum(least, (grams[at : at + 2048, None] * self.factors).min(0))
        return ((least * _MIX) >> np.uint64(48)).astype(np.uint16)[self.order]

    def recall(self, similarity: float, depth: int, draws: int = 50_000) -> float:
        """Share of pairs with that similarity that have the first ``depth`` values of some tree in common."""
        equal = np.random.default_rng(2).random((draws, VALUES), np.float32) < similarity
        met = np.zeros(draws, bool)
        for columns in self.order[:, :depth]:
            met |= equal[:, columns].all(1)
        return float(met.mean())

    def matched_depth(self, similarity: float, recall: float) -> int:
        """Shorten prefixes level by level until enough pairs of that similarity share one."""
        depth = MAX_DEPTH
        while depth > 1 and self.recall(similarity, depth) < recall:
            depth -= 1
        return depth


def _sketches(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """doc_id, key of its set of grams (NULL without words) and its labels."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("key", T.LongType()),
                           T.StructField("labels", T.ArrayType(T.BinaryType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            keys, labels = [], []
            for value in batch.column(1):
                grams = word_grams(value.as_py())
                keys.append(set_key(grams) if len(grams) else None)
                labels.append([row.tobytes() for row in forest.labels(grams)] if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(labels, pa.list_(pa.binary()))], names=schema.names
            )

    return docs.select(F.col(id_col), F.coalesce(text, F.lit(""))).mapInArrow(run, schema)


def _neighbours(labels: DataFrame, depth: int) -> DataFrame:
    """Edges (hi, lo) from sorted labels to the first one with the same prefix.

    A task's first and last label are returned too, with tree and label, because
    their neighbours may be in the tasks before and after.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, ends = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, key = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("tree", "hi"))
            values = np.frombuffer(b"".join(batch.column("label").to_pylist()), np.uint16).reshape(-1, MAX_DEPTH)
            ends = [*ends[:1], (tree[0], values[0], key[0]), (tree[-1], values[-1], key[-1])]
            prefix = np.column_stack([tree.astype(np.uint16), values[:, :depth]])
            new = np.ones(len(key), bool)
            new[1:] = (prefix[1:] != prefix[:-1]).any(1)
            first = key[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            if before is not None and (before[0] == prefix[0]).all():
                first[np.cumsum(new) == 1] = before[1]
            before = prefix[-1], first[-1]
            joined = first != key
            yield _edges(key[joined], first[joined])
        if ends:
            tree, values, key = zip(ends[0], ends[-1])
            yield _edges(key, key, tree, [v.tobytes() for v in values])

    return labels.sortWithinPartitions("tree", "label", "hi").mapInArrow(run, "hi long, lo long, tree int, label binary")


def _edges(hi, lo, tree=None, label=None) -> pa.RecordBatch:
    none = [None] * len(hi)
    columns = [pa.array(hi, pa.int64()), pa.array(lo, pa.int64()), pa.array(tree or none, pa.int32()), pa.array(label or none, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["hi", "lo", "tree", "label"])


def _families(sets: DataFrame, depth: int, folder: str) -> DataFrame:
    """key and family of all sets that share a prefix of ``depth`` values with another one."""
    labels = sets.select(F.col("key").alias("hi"), F.posexplode("labels").alias("tree", "label"))
    _neighbours(labels.repartitionByRange("tree", "label", "hi"), depth).write.parquet(f"{folder}/edges")
    edges = sets.sparkSession.read.parquet(f"{folder}/edges")
    across = _neighbours(edges.where("label IS NOT NULL").select("hi", "tree", "label").repartition(1), depth)
    return connected_components(edges.unionByName(across).select("hi", "lo")).select(
        F.col("node").alias("key"), F.col("root").alias("family")
    )


def set_key(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def _shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of grams that each two sets share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, gram = row[many[gram] > 1], gram[many[gram] > 1]
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], np.unique(gram[order], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, 2048):
        begin, end = np.searchsorted(gram, [low, low + 2048])
        part = np.zeros((len(sets), 2048), np.float32)
        part[row[begin:end], gram[begin:end] - low] = 1
        shared += part @ part.T
    return shared


def _compare(similarity: float):
    """Function that links the sets of some families, or of two chunks of a large one."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, a, b), part in rows.drop_duplicates(["key", "a", "b"]).groupby(["family", "a", "b"], sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in part["grams"]]
            sizes, shared = np.array([len(s) for s in sets]), _shared_grams(sets)
            linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
            np.fill_diagonal(linked, False)
            chunk = part["chunk"].to_numpy()
            if a != b:
                linked &= chunk[:, None] != chunk
            keys, root = part["key"].to_numpy(), np.arange(len(sets))
            while True:
                least = np.minimum(root, np.where(linked, root, len(sets)).min(1))
                least = least[least]
                if (least == root).all():
                    break
                root = least
            links = linked @ part["copies"].to_numpy()
            has = linked.any(1)
            out.append(pd.DataFrame({"key": keys[has], "joined": keys[root[has]], "links": links[has]}))
        return pd.concat(out) if out else pd.DataFrame({"key": [], "joined": [], "links": []}, dtype="int64")

    return compare


def _common_grams(rows: pd.DataFrame) -> pd.DataFrame:
    """The grams that more than half of the given sets of each family have."""
    out = []
    for family, sets in rows.groupby("family")["grams"]:
        grams, counts = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in sets]), return_counts=True)
        out.append((family, grams[2 * counts > len(sets)].tobytes()))
    return pd.DataFrame(out, columns=["family", "common"])


def _with_steps(members: DataFrame, similarity: float) -> DataFrame:
    """Add ``step``: the distance to the family's common grams, in whole steps."""
    schema = T.StructType([*(f for f in members.schema.fields if f.name != "common"), T.StructField("step", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for grams, common in zip(batch.column("grams").to_pylist(), batch.column("common").to_pylist()):
                a, b = np.frombuffer(grams, np.uint64), np.frombuffer(common or b"", np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                steps.append(int((1 - shared / (len(a) + len(b) - shared)) * STEPS / max(1 - similarity, 1e-9) + 1e-9))
            columns = [batch.column(f.name) for f in schema.fields[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(steps, pa.int32())], names=schema.names)

    return members.mapInArrow(run, schema)


def _large_families(members: DataFrame, similarity: float, chunk_sets: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """What distances settle in large families (key, joined, links), and the chunks left to compare.

    By the triangle inequality two sets are linked if their distances to the
    common grams add up to at most the greatest linking distance, and not linked
    if they differ by more than it.
    """
    # One set in every ``chunks`` names the common grams: about ``chunk_sets`` a family. Any choice gives the same links.
    some = members.where(F.pmod(F.xxhash64("key"), F.col("chunks")) == 0).select("family", "grams")
    common = some.groupBy("family").applyInPandas(_common_grams, "family long, common binary")
    _with_steps(members.join(common, "family", "left"), similarity).write.parquet(f"{folder}/large")
    members = members.sparkSession.read.parquet(f"{folder}/large")
    steps = members.groupBy("family", "step").agg(
        F.ceil(F.count(F.lit(1)) / chunk_sets).cast("long").alias("parts"), F.sum("copies").alias("copies"), F.min("key").alias("hub")
    )
    steps = steps.groupBy("family").agg(F.array_sort(F.collect_list(F.struct("step", "parts", "copies", "hub"))).alias("steps"))
    members = members.join(steps, "family")
    near = F.filter("steps", lambda s: s["step"] + F.col("step") + 2 <= STEPS)
    own = F.when(2 * F.col("step") + 2 <= STEPS, F.col("copies")).otherwise(0)
    settled = members.where(F.size(near) > 0).select(
        "key", near[0]["hub"].alias("joined"), (F.aggregate(near["copies"], F.lit(0).cast("long"), lambda a, b: a + b) - own).alias("links")
    ).where("links > 0")

    chunk = lambda step, part: step.cast("long") * 2**32 + part
    unsure = F.filter("steps", lambda s: (s["step"] + F.col("step") + 2 > STEPS) & (F.abs(s["step"] - F.col("step")) <= STEPS))
    others = F.flatten(F.transform(unsure, lambda s: F.transform(F.sequence(F.lit(0).cast("long"), s["parts"] - 1), lambda p: chunk(s["step"], p))))
    parts = F.filter("steps", lambda s: s["step"] == F.col("step"))[0]["parts"]
    open_chunks = (
        members.withColumn("chunk", chunk(F.col("step"), F.pmod(F.xxhash64("key", F.lit(1)), parts))).withColumn("other", F.explode(others))
        .withColumns({"a": F.least("chunk", "other"), "b": F.greatest("chunk", "other")}).withColumn("unit", F.xxhash64("family", "a", "b"))
    )
    return settled, open_chunks


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text: str = "text",
    chunk_sets: int = 500,
) -> DataFrame:
    """doc_id, class_id and n_links for every document.

    ``n_links`` counts the other documents with at least that Jaccard similarity.
    Documents connected by links are a class, named by its least id.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "near-duplicates")
    _sketches(docs, id_col, text).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    sketches.where("key IS NOT NULL").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.any_value("labels").alias("labels")
    ).write.parquet(f"{folder}/labelled")
    sets = spark.read.parquet(f"{folder}/labelled")
    family = _families(sets, Forest().matched_depth(similarity, recall), folder)
    sizes = family.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / chunk_sets).cast("int").alias("chunks"))

    members = sets.drop("labels").join(family, "key").join(sizes, "family")
    texts = docs.select(F.col(id_col).alias("first_id"), F.col(text).alias("text")).join(members, "first_id")
    fields = [f for f in members.schema.fields if f.name != "first_id"]
    schema = T.StructType([*fields, T.StructField("grams", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [word_grams(t or "") for t in batch.column(0).to_pylist()]
            same = [set_key(g) == k for g, k in zip(grams, batch.column("key").to_pylist())]
            columns = [*batch.columns[1:], pa.array([g.tobytes() for g in grams], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(same, pa.bool_()))

    texts.select("text", *[f.name for f in fields]).mapInArrow(cut, schema).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    settled, open_chunks = _large_families(members.where("chunks > 1").dropDuplicates(["key"]), similarity, chunk_sets, folder)
    zero = F.lit(0).cast("long")
    # Small families share a task call.
    whole = members.where("chunks = 1").withColumns({"chunk": zero, "a": zero, "b": zero, "unit": F.pmod(F.xxhash64("family"), F.lit(997))})
    columns = ["unit", "family", "a", "b", "key", "chunk", "copies", "grams"]
    compared = whole.select(columns).unionByName(open_chunks.select(columns)).groupBy("unit").applyInPandas(
        _compare(similarity), "key long, joined long, links long"
    )
    compared.unionByName(settled).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = connected_components(links.select(F.col("key").alias("hi"), F.col("joined").alias("lo")))
    found = (
        sets.select("key", "copies", "first_id")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    names = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = found.join(names, "root").select("key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sketches.select("doc_id", "key").join(found, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
