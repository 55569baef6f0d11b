"""Pack tokenised documents into fixed-length sequences, as few as can be shown possible.

Texts become token ids once; from then on only the lengths of their pieces are
moved.  Pieces are dealt to partitions, each packed best-fit decreasing, and
dual-feasible functions give a lower bound on the sequences each partition
needs.  A partition within one sequence of its bound is certified and gives up
only its emptiest sequence, the remainder that rounding left; one with a larger
gap gives up every sequence with free space.  What was given up is dealt anew
over fewer partitions and packed again, so partitions exchange documents until
a single certified partition is left.

Defined results: NULL and empty texts are one end token.  Repeated rows are
packed once each.  An empty table gives no pieces.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.session import new_run_folder

#: Words whose ids a Python worker keeps, so that frequent words are tokenised once.
KEPT_WORDS = 1_000_000

_word_ids: dict[str, dict[str, bytes]] = {}


def _encoder(tokenizer_file: str):
    """Function from texts to their ids as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins text across it, so a text's ids
    are those of its words in order.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    known = _word_ids.setdefault(tokenizer_file, {"": b""})

    def encode(texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = [w for w in set(words) if w not in known]
            if new:
                if len(known) + len(new) > KEPT_WORDS:
                    known.clear()
                    known[""] = b""
                    new = list(set(words) - {""})
                for word, ids in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    known[word] = np.array(ids.ids, "<u4").tobytes()
            yield b"".join(map(known.__getitem__, words))

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: piece, start, length and the CRC-32 of its ids.

    ``end_id`` closes every document.  Only documents longer than ``length`` are cut.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            row, piece, size, crc = [], [], [], []
            for i, ids in enumerate(encode(batch.column(1).to_pylist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    row.append(i)
                    piece.append(k)
                    size.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            pieces = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(pieces), pa.array(pieces.astype("int64") * length),
                 pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                names=schema.names,
            )

    return docs.select(F.col(id_col), F.coalesce(text, F.lit(""))).mapInArrow(cut, schema)


def least_bins(sizes: np.ndarray, capacity: int) -> float:
    """Lower bound, before rounding up, on the bins that items of these sizes need.

    The larger of two families of dual-feasible functions: one drops items below a
    threshold and lifts those above its complement to a full bin, the other rounds
    sizes down to multiples of 1/k after scaling by k + 1.
    """
    count = np.bincount(sizes, minlength=capacity + 1).astype("float64")
    total = count * np.arange(capacity + 1)
    mass, many = np.cumsum(total), np.cumsum(count)
    low = np.arange(0, capacity // 2 + 1)
    below = np.where(low > 0, mass[low - 1], 0.0)
    lifted = (mass[capacity - low] - below) / capacity + (many[capacity] - many[capacity - low])
    best = float(lifted.max())
    size = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size / capacity, scaled // capacity / k)
        best = max(best, float((value * count).sum()))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest first, each into the fullest bin that has room."""
    bins, offsets = np.empty(len(sizes), "int64"), np.empty(len(sizes), "int64")
    with_room: dict[int, list[int]] = {}
    rooms = used = 0  # bit r of rooms: some bin has exactly r places left
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            which = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, which, used = capacity, used, used + 1
        bins[i], offsets[i] = which, capacity - room
        if room > size:
            with_room.setdefault(room - size, []).append(which)
            rooms |= 1 << (room - size)
    return bins, offsets


def _packer(capacity: int, turn: int, last: bool, columns: list[str]):
    """Function that packs one partition and marks the sequences it does not give up."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(sizes, capacity)
        fill = np.bincount(bins, weights=sizes)
        settled = np.ones(len(fill), bool)
        if not last:
            certified = len(fill) - least_bins(sizes, capacity) < 1
            settled = np.arange(len(fill)) != fill.argmin() if certified else fill == capacity
        number = (turn << 56) + (int(key[0]) << 28)
        return rows.assign(sequence_id=number + bins, offset=offsets, settled=settled[bins])[columns]

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 4096, pieces_per_partition: int = 50_000, max_rounds: int = 8) -> DataFrame:
    """``pieces`` (with a length column) plus sequence_id and a gapless offset in it.

    Every round's result is stored in the shared folder.  After ``max_rounds``
    exchanges whatever is packed stays as it is.
    """
    spark, folder = pieces.sparkSession, new_run_folder(pieces.sparkSession, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    left = spark.read.parquet(f"{folder}/pieces")
    schema = T.StructType([*left.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("settled", T.BooleanType())])
    done = None
    for turn in range(max_rounds):
        parts = max(1, math.ceil(left.count() / pieces_per_partition))
        last = parts == 1 or turn == max_rounds - 1
        part = F.pmod(F.xxhash64(*left.columns, F.lit(turn)), F.lit(parts))
        (left.withColumn("part", part).groupBy("part")
         .applyInPandas(_packer(capacity, turn, last, schema.names), schema).write.parquet(f"{folder}/round-{turn}"))
        packed = spark.read.schema(schema).parquet(f"{folder}/round-{turn}")
        settled = packed.where("settled").drop("settled")
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        left = packed.where("NOT settled").drop("settled", "sequence_id", "offset")
    return done
