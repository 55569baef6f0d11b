"""Align the tokens of two tokenizers, and count which tokens stand for each other.

Two tokenizers cut the same bytes differently.  Wherever a token of both ends, a
group closes; all tokens of a group stand for the same stretch of text.

1. A text is cut into ranges.  A range need not end where a token or a word does:
   its tokens are those that end in it.  Each range gives a ``Fragment``: tokens
   before its first common end, the groups closed in it, and tokens after its
   last.  Joining fragments is associative, so the ranges of a very long document
   are dealt to tasks and joined a few at a time, level by level.
2. No token of either tokenizer reaches over a single space between two other
   characters into the next word.  So a range is tokenised with the rest of the words
   at its two ends, and not with the whole document.
3. Links are counted in Spark: in how many documents each pair of ids stands in one
   group, and which partner of an id is its most frequent.  Spark broadcasts these
   counts only while their stored table is small, and else joins by shuffling.

Defined results: a NULL or empty text has no tokens, nor has a text that one of the
tokenizers does not give back byte for byte.  Repeated rows count as documents of
their own.  An empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import pickle
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.session import new_run_folder

#: The space that opens a word: neither side of it is white space.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: How the ranked tokenizer splits a text before it joins bytes within each part.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fragments joined by one call.
FAN_IN = 16


class Groups(NamedTuple):
    """Closed groups: their ids as text, their numbers of tokens, groups and links, and how often each pair is linked."""

    text: str
    counts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def __add__(self, after: Groups) -> Groups:
        if not self.text or not after.text:
            return self if self.text else after
        pairs, place = np.unique(np.concatenate([self.pairs, after.pairs]), return_inverse=True)
        times = np.bincount(place, np.concatenate([self.times, after.times]), len(pairs)).astype(np.int64)
        return Groups(self.text + after.text, self.counts + after.counts, pairs, times)


NO_GROUPS = Groups("", np.zeros(4, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))


#: Every id as text with each of the marks that may follow it, as far as ids have been seen.
_id_texts: list[str] = []


def closed_groups(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray) -> Groups:
    """Groups of tokens, given the number of the group that each is in."""
    if not len(a):
        return NO_GROUPS
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    # Every token of the first tokenizer is linked with all of the second's in its group.
    links = size_b[group_a]
    first = np.repeat(np.cumsum(size_b)[group_a] - links - np.cumsum(links) + links, links)
    pairs, times = np.unique(np.repeat(a.astype(np.int64) << 32, links) | b[first + np.arange(len(first))], return_counts=True)
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    # Three times an id, and 1 or 2 more at the end of a group's first or second part.
    codes, ends = 3 * np.concatenate([a, b])[order], np.cumsum(size_a + size_b)
    codes[ends - size_b - 1] += 1
    codes[ends - 1] += 2
    for i in range(len(_id_texts) // 3, int(codes.max()) // 3 + 1):
        _id_texts.extend((f"{i},", f"{i}|", f"{i};"))
    text = "".join(map(_id_texts.__getitem__, codes.tolist()))
    return Groups(text, np.array([len(a), len(b), len(size_a), len(first)]), pairs, times)


class Fragment(NamedTuple):
    """What a range of a text says about groups.

    ``head`` and ``tail`` hold the ids of either tokenizer before the first end they share and
    after the last one.  If they share none, all ids are in ``head`` and ``closed`` is None.
    """

    head: tuple[np.ndarray, np.ndarray]
    closed: Groups | None
    tail: tuple[np.ndarray, np.ndarray]

    def __add__(self, after: Fragment) -> Fragment:
        meet = lambda ids: tuple(np.concatenate(both) for both in zip(ids, after.head))
        if self.closed is None:
            return after._replace(head=meet(self.head))
        if after.closed is None:
            return self._replace(tail=meet(self.tail))
        a, b = meet(self.tail)
        met = closed_groups(a, np.zeros(len(a), np.int64), b, np.zeros(len(b), np.int64))
        return Fragment(self.head, self.closed + met + after.closed, after.tail)


_NO_IDS = (np.empty(0, np.int64), np.empty(0, np.int64))
#: The start of a text, where both tokenizers end.
START = Fragment(_NO_IDS, NO_GROUPS, _NO_IDS)


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, from_start: bool = False) -> Fragment:
    """The fragment of a range's tokens, given where each ends and whether the range starts the text."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(common):
        return Fragment((a, b), None, _NO_IDS)
    in_a, in_b = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
    if from_start:
        # No tokens come before the first group, so it is closed too.
        inner_a, inner_b = in_a < len(common), in_b < len(common)
        closed = closed_groups(a[inner_a], in_a[inner_a], b[inner_b], in_b[inner_b])
        return Fragment(_NO_IDS, closed, (a[~inner_a], b[~inner_b]))
    inner_a, inner_b = (in_a > 0) & (in_a < len(common)), (in_b > 0) & (in_b < len(common))
    return Fragment(
        (a[in_a == 0], b[in_b == 0]), closed_groups(a[inner_a], in_a[inner_a] - 1, b[inner_b], in_b[inner_b] - 1),
        (a[in_a == len(common)], b[in_b == len(common)]),
    )


def text_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of ``size`` characters: the words they touch, the bytes in these before the range, and its own bytes.

    A range that ends in the very word it began in goes on to that word's end, so no
    word is read by more than two ranges.
    """
    text = " " + text
    low = first_word = 0
    while low < len(text):
        high = low + size
        after = _WORD_START.search(text, high)
        end, last_word = after.start() if after else len(text), high
        while last_word > first_word and not _WORD_START.match(text, last_word):
            last_word = max(text.rfind(" ", first_word, last_word), first_word)
        if last_word <= first_word or high >= len(text):
            high = last_word = end
        yield text[first_word + 1 : end], len(text[first_word:low].encode()), len(text[low:high].encode())
        low, first_word = high, last_word


class Aligner:
    """Both tokenizers: one from a file of ranked byte strings, one from a file of pieces."""

    def __init__(self, rank_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{piece_file} has pieces that reach into the next word")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])

    def fragments(self, texts: list[str], skips: list[int] | None = None, sizes: list[int] | None = None) -> Iterator[Fragment | None]:
        """One fragment per text with a space before it, None if a tokenizer does not give its bytes back.

        With ``skips`` and ``sizes``, only of the tokens that end in so many bytes after the skipped ones.
        """
        for n, text in enumerate(texts):
            b = self.b.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
                yield None
                continue
            tokens = []
            for ids, token_sizes in ((self.a.encode_to_numpy(" " + text, disallowed_special=()), self.a_sizes), (b, self.b_sizes)):
                ids = np.asarray(ids, np.int64)
                ends = np.cumsum(token_sizes[ids])
                inside = slice(None) if skips is None else slice(*np.searchsorted(ends, [skips[n], skips[n] + sizes[n]], "right"))
                tokens += [ids[inside], ends[inside]]
            yield fragment(*tokens, from_start=skips is None)


def _result_schema(id_type: T.DataType) -> T.StructType:
    counts = [T.StructField(c, T.LongType()) for c in ("row", "n_a", "n_b", "n_groups", "n_links")]
    return T.StructType([T.StructField("doc_id", id_type), *counts, T.StructField("groups_sha256", T.StringType()),
                         T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])


def _results(ids: pa.Array, rows: pa.Array, found: list[Groups | None], names: list[str]) -> pa.RecordBatch:
    """One row per document; None and texts without tokens have zeros and no hash."""
    found = [NO_GROUPS if g is None else g for g in found]
    counts = np.array([g.counts for g in found]).reshape(-1, 4)
    hashes = [hashlib.sha256(g.text[:-1].encode()).hexdigest() if g.text else "" for g in found]
    places = pa.array(np.cumsum([0, *(len(g.pairs) for g in found)]), pa.int32())
    lists = [pa.ListArray.from_arrays(places, pa.array(np.concatenate([v, *(getattr(g, k) for g in found)])))
             for k, v in (("pairs", NO_GROUPS.pairs), ("times", NO_GROUPS.times))]
    return pa.RecordBatch.from_arrays([ids, rows, *(pa.array(c) for c in counts.T), pa.array(hashes, pa.string()), *lists], names=names)


def _long_texts(docs: DataFrame, files: tuple[str, str], range_size: int) -> DataFrame:
    """Groups of long texts, whose ranges are dealt to tasks and then joined level by level."""
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "fragments")
    id_field, result = docs.schema["doc_id"], _result_schema(docs.schema["doc_id"].dataType)
    place = T.StructType([id_field, T.StructField("row", T.LongType()), T.StructField("part", T.LongType())])
    of_ranges = T.StructType([*place, T.StructField("words", T.StringType()), T.StructField("skip", T.LongType()), T.StructField("size", T.LongType())])
    of_fragments = T.StructType([*place, T.StructField("fragment", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                for part, found in enumerate(text_ranges(batch.column(2)[n].as_py(), range_size)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(n, 1), batch.column(1).slice(n, 1), *(pa.array([v]) for v in (part, *found))], names=of_ranges.names
                    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for batch in batches:
            found = aligner.fragments(*(c.to_pylist() for c in batch.columns[3:]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(map(pickle.dumps, found), pa.binary())], names=of_fragments.names)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        parts = [pickle.loads(f) for f in rows["fragment"]]
        found = None if any(p is None for p in parts) else reduce(Fragment.__add__, parts)
        return rows.iloc[:1].assign(part=rows["part"] // FAN_IN, fragment=pickle.dumps(found))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pickle.loads(f) for f in batch.column(3).to_pylist()]
            yield _results(*batch.columns[:2], [f and (START + f).closed for f in found], result.names)

    docs.mapInArrow(cut, of_ranges).repartition(F.xxhash64("row", "part")).mapInArrow(align, of_fragments).write.parquet(f"{folder}/level-0")
    parts, level = spark.read.schema(of_fragments).parquet(f"{folder}/level-0"), 0
    most = parts.select(F.max("part")).first()[0] or 0
    while most:
        parts.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInPandas(join, of_fragments).write.parquet(f"{folder}/level-{level + 1}")
        level, most = level + 1, most // FAN_IN
        parts = spark.read.schema(of_fragments).parquet(f"{folder}/level-{level}")
    return parts.mapInArrow(close, result)


def align_tokens(
    docs: DataFrame, rank_file: str, piece_file: str, id_col: str = "doc_id", text: str = "text", range_size: int = 1 << 18
) -> DataFrame:
    """Groups of every document: doc_id, row, numbers of tokens, groups and links, hash of the groups, linked pairs and how often.

    A pair is the first tokenizer's id times 2**32 plus the second's.  Texts of more than
    ``range_size`` characters are aligned in ranges.  The result is stored in the shared folder.
    """
    spark, path, files = docs.sparkSession, new_run_folder(docs.sparkSession, "aligned"), (rank_file, piece_file)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    schema = _result_schema(rows.schema["doc_id"].dataType)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for batch in batches:
            for part in (batch.slice(at, 100) for at in range(0, batch.num_rows, 100)):
                found = [f and f.closed for f in aligner.fragments(part.column(2).to_pylist())]
                yield _results(*part.columns[:2], found, schema.names)

    is_long = F.length("text") > range_size
    rows.where(~is_long).mapInArrow(align, schema).write.parquet(path)
    _long_texts(rows.where(is_long).withColumn("row", -1 - F.col("row")), files, range_size).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per linked pair of ids: in how many documents it is linked, and whether no pair of its first id is in more."""
    path = new_run_folder(aligned.sparkSession, "link-counts")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts.withColumn("best", F.col("docs") == most).write.parquet(path)
    return aligned.sparkSession.read.parquet(path)


def link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, with the sum of its links' counts and the number of links that are an id's best."""
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")))
    sums = links.join(counts, links["pairs"] == counts["pair"]).groupBy("row").agg(
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    )
    return aligned.drop("pairs", "times").join(sums, "row", "left").fillna(0, ["count_sum", "n_best"])
