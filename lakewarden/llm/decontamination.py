"""Find benchmark passages in documents, allowing for small edits.

If a text of m bytes occurs with at most e edits, the two share at least
``m - q + 1 - q * e`` of the text's substrings of length q, all of them near
one diagonal.  Documents are searched in that order of cost:

1. One pass marks every position whose q-gram occurs in some benchmark item of
   a length class; stretches with fewer marks than the bound are skipped.
2. In the rest, shared q-grams are counted per item in overlapping bands of
   diagonals, and bands that reach the item's bound are kept.
3. A banded alignment measures the true number of edits.

Case, in any script, and the kind of white space do not count as edits.  The benchmark is
sent to the tasks in blocks of bounded size, with one pass over the documents
per block.

Defined results: NULL and empty texts match nothing; nor do items shorter than
``min_item_bytes``, which ordinary prose would contain by chance.  Items with
equal texts are all reported.  Starts and ends are in characters.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Q = 12
_FOLD = bytes(32 if c in b"\t\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
_TABLE_BITS = 22


def fold(text: str) -> bytes:
    """The text's bytes without case, and with spaces for other ASCII white space.

    Each character is folded by itself, to any number of bytes.  The letter i is the
    same with and without its dot, as capitals of both kinds stand for it.
    """
    if not text.isascii():
        text = text.replace("\u0130", "i").replace("\u0131", "i").replace("\u0307", "").casefold()
    return text.encode().translate(_FOLD)


def character_spans(text: str, starts: tuple[int, ...], ends: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of ``text`` that hold the given ranges of its folded bytes."""
    until = np.cumsum([len(fold(c)) for c in text])
    return np.searchsorted(until, starts, "right"), np.searchsorted(until, ends) + 1


def qgram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each substring of ``Q`` bytes."""
    mix = np.uint64(0x9E3779B97F4A7C15)
    one = data.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * np.uint64(257) + one[1:]
    four = (two[:-2] * mix) ^ two[2:]
    eight = (four[:-4] * mix) ^ (four[4:] >> np.uint64(7))
    return ((eight[:-4] ^ (eight[:-4] >> np.uint64(29))) * mix + four[8:]) * mix


def edits_in_band(item: bytes, text: bytes, diagonal: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    The part starts within ``width`` bytes of ``diagonal`` and stays that near to it.
    """
    steps = np.arange(2 * width + 1)
    data = np.frombuffer(item, np.uint8)
    padded = np.full(len(item) + 2 * width + 1, 256, np.int16)
    low = diagonal - width
    part = np.frombuffer(text[max(low, 0) : max(0, low + len(padded))], np.uint8)
    padded[max(-low, 0) : max(-low, 0) + len(part)] = part
    row = np.where((steps + low >= 0) & (steps + low <= len(text)), 0, len(item))
    for i, c in enumerate(data):
        moved = row + (padded[i : i + len(steps)] != c)
        moved[:-1] = np.minimum(moved[:-1], row[1:] + 1)
        row = np.minimum.accumulate(moved - steps) + steps
    ends = low + len(item) + steps
    row = np.where((ends >= 0) & (ends <= len(text)), row, len(item))
    best = int(row.argmin())
    return int(row[best]), int(ends[best])


class BenchmarkIndex:
    """Q-grams of benchmark items, by length class."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float, min_item_bytes: int):
        self.items = [(i, fold(t).strip()) for i, t in items if t]
        self.items = [x for x in self.items if len(x[1]) >= max(min_item_bytes, 2 * Q)]
        self.edits = [min(int(edit_rate * len(t)), (len(t) - Q) // Q) for _, t in self.items]
        self.bounds = [len(t) - Q + 1 - Q * e for (_, t), e in zip(self.items, self.edits)]
        self.classes: dict[int, list[int]] = defaultdict(list)
        self.table = np.zeros(1 << _TABLE_BITS, np.uint8)
        codes, items_at, offsets = [], [], []
        for n, (_, text) in enumerate(self.items):
            bit = min(7, max(0, len(text).bit_length() - 6))
            self.classes[bit].append(n)
            found = qgram_codes(np.frombuffer(text, np.uint8))
            self.table[found >> np.uint64(64 - _TABLE_BITS)] |= np.uint8(1 << bit)
            codes.append(found)
            items_at.append(np.full(len(found), n))
            offsets.append(np.arange(len(found)))
        if codes:
            codes, items_at, offsets = map(np.concatenate, (codes, items_at, offsets))
            order = np.argsort(codes, kind="stable")
            self.codes, self.items_at, self.offsets = codes[order], items_at[order], offsets[order]

    def _stretches(self, marks: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of positions with enough marks for some item of a length class."""
        for bit, members in self.classes.items():
            hits = (marks >> bit) & 1
            least = min(self.bounds[n] for n in members)
            if hits.sum() < least:
                continue
            size = max(len(self.items[n][1]) + self.edits[n] for n in members)
            at = np.flatnonzero(hits)
            full = np.flatnonzero(at[least - 1 :] - at[: len(at) - least + 1] < size)
            begin = end = -1
            for a, b in zip(at[full], at[full + least - 1]):
                if a > end:
                    if end >= 0:
                        yield begin, end
                    begin = int(a)
                end = int(b) + 1
            if end >= 0:
                yield begin, end

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every benchmark passage in ``text``."""
        data = fold(text)
        if len(data) < Q or not self.items:
            return []
        codes = qgram_codes(np.frombuffer(data, np.uint8))
        marks = self.table[codes >> np.uint64(64 - _TABLE_BITS)]
        places = {p for begin, end in self._stretches(marks) for p in range(begin, end)} if marks.any() else ()
        if not places:
            return []
        where = np.array(sorted(places))
        where = where[marks[where] > 0]
        first, last = (np.searchsorted(self.codes, codes[where], side) for side in ("left", "right"))
        many = last - first
        posting = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        item, diagonal = self.items_at[posting], np.repeat(where, many) - self.offsets[posting]
        enough = np.bincount(item, minlength=len(self.items)) >= self.bounds
        out = []
        for n in np.flatnonzero(enough):
            out += self._verify(int(n), np.sort(diagonal[item == n]), data)
        if not out or text.isascii():
            return out
        names, starts, ends, edits = zip(*out)
        starts, ends = character_spans(text, starts, ends)
        return list(zip(names, starts.tolist(), ends.tolist(), edits))

    def _verify(self, n: int, diagonals: np.ndarray, data: bytes) -> list[tuple[int, int, int, int]]:
        """Align one item in each band of diagonals that holds enough of its q-grams."""
        (name, text), edits, bound = self.items[n], self.edits[n], self.bounds[n]
        found: list[tuple[int, int, int, int]] = []
        step = edits + 1
        low = (diagonals // step) * step
        for band in np.unique(np.concatenate([low, low - step])):  # each band overlaps the next by half
            inside = diagonals[np.searchsorted(diagonals, band) : np.searchsorted(diagonals, band + 2 * step)]
            if len(inside) < bound:
                continue
            centre = int(np.median(inside))
            if data[max(centre, 0) : centre + len(text)] == text:
                start, end, cost = centre, centre + len(text), 0
            else:
                cost, end = edits_in_band(text, data, centre, 2 * step)
                if cost > edits:
                    continue
                back = edits_in_band(text[::-1], data[::-1], len(data) - end, 2 * step)[1]
                start = max(0, len(data) - back)
            if found and start < found[-1][2]:  # the same passage, seen from two bands
                if cost < found[-1][3]:
                    found[-1] = (name, start, end, cost)
            else:
                found.append((name, start, end, cost))
        return found


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.05,
    min_item_bytes: int = 40,
    block_bytes: int = 4_000_000,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """doc_id, item_id, start, end and edits of each passage of ``benchmark`` (item_id, text) in ``docs``."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text <> ''")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType),
        *(T.StructField(name, T.LongType()) for name in ("item_id", "start", "end", "edits")),
    ])
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part])

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(sent.value, edit_rate, min_item_bytes)
            for batch in batches:
                rows, hits = [], []
                for i, value in enumerate(batch.column(1)):
                    for hit in index.search(value.as_py()):
                        rows.append(i)
                        hits.append(hit)
                columns = zip(*hits) if hits else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                    names=schema.names,
                )

        one = docs.select(F.col(id_col), F.col(text)).where(F.col(text).isNotNull()).mapInArrow(run, schema)
        found = one if found is None else found.unionByName(one)
    return found
