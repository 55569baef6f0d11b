"""Group spelling variants: words that differ by one letter, under the much more frequent one.

1. Two words one edit apart agree on two of three parts, counted from the start and
   from the end.  Each word is sent to the tasks of its parts, so only words that may
   be near meet, and a task holds some ten thousand words at any vocabulary size.
   Parts shared by too many words are replaced by what is left of a word when one
   letter is dropped, which only so many words can share as there are letters.
2. A task keeps one bit set per position and letter, a bit for each of its words.
   Walking along a word's letters, it keeps the set of words that agree so far and,
   with positions shifted by one either way, the sets of those one letter off.  Each
   step treats all words at once.  Words are taken in order, so a word starts from the
   sets of the letters it shares with the one before.
3. A word's form is its most frequent near word, if frequent enough.  Forms are
   followed to their end by doubling steps.

Defined results: a word without near words has none counted and is its own root.  NULL
and empty texts have no words.  Repeated rows count each.  An empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.session import new_run_folder


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for runs of Latin letters, A-Z in lower case, of at least that length and that many occurrences."""
    word = re.compile(rf"[a-z\u00C0-\u00FF]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                # Bytes change the case of ASCII letters alone.
                found.update(word.findall(value.as_py().encode().lower().decode()))
            if len(found) > 500_000:
                yield table()
                found.clear()
        yield table()

    words = docs.where(F.col(text).isNotNull()).select(text).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class LetterIndex:
    """Bit sets over a sorted list of words: by position and letter, and by length."""

    def __init__(self, words: list[str]):
        self.words = words
        sizes = np.array([len(w) for w in words])
        letters = np.zeros((len(words), int(sizes.max()) + 2), np.uint32)
        for i, w in enumerate(words):
            letters[i, : len(w)] = np.frombuffer(w.encode("utf-32-le"), np.uint32)
        bits = lambda chosen: int.from_bytes(np.packbits(chosen, bitorder="little").tobytes(), "little")
        self.of_length = {int(n): bits(sizes == n) for n in np.unique(sizes)}
        self.at = [{chr(c): bits(column == c) for c in np.unique(column) if c} for column in letters.T]

    def near(self) -> Iterator[tuple[int, int]]:
        """Places of every two words that differ by one inserted, deleted or replaced letter, both ways round."""
        everything, before = (1 << len(self.words)) - 1, ""
        # After each letter: words equal so far, and those with one letter replaced, missing or added.
        steps = [(everything, 0, 0, everything)]
        for place, word in enumerate(self.words):
            same = next((i for i, (x, y) in enumerate(zip(before, word)) if x != y), min(len(before), len(word)))
            del steps[same + 1 :]
            for i in range(same, len(word)):
                equal, replaced, missing, added = steps[i]
                here = self.at[i].get(word[i], 0)
                steps.append((
                    equal & here,
                    replaced & here | equal,
                    (missing & self.at[i - 1].get(word[i], 0) if i else 0) | equal,
                    added & self.at[i + 1].get(word[i], 0) | equal & here,
                ))
            equal, replaced, missing, added = steps[-1]
            n, before = len(word), word
            found = replaced & ~equal & self.of_length[n] | missing & self.of_length.get(n - 1, 0) | added & self.of_length.get(n + 1, 0)
            while found:
                last = found.bit_length() - 1
                yield place, last
                found ^= 1 << last


def _shared_parts(word: Column, least: int) -> Column:
    """Keys that two words one edit apart share, for either length that the shorter of them may have."""
    size = F.length(word)

    def keys(shorter: Column) -> Column:
        a = F.floor(shorter / 3).cast("int")
        c = F.floor((shorter - a) / 2).cast("int")
        b = shorter - a - c
        parts = (F.left(word, a + b), F.concat(F.left(word, a), F.right(word, c)), F.right(word, b + c))
        return F.array(*[F.xxhash64(shorter, F.lit(n), p) for n, p in enumerate(parts)])

    return F.when(size > least, F.concat(keys(size), keys(size - 1))).otherwise(keys(size))


def _without_one_letter(word: Column) -> Column:
    dropped = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.left(word, i - 1), F.right(word, F.length(word) - i)))
    return F.transform(F.array_distinct(F.array_append(dropped, word)), lambda k: F.xxhash64(k))


def near_words(vocabulary: DataFrame, words_per_task: int = 8_192) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n) that are one edit apart."""
    spark, folder = vocabulary.sparkSession, new_run_folder(vocabulary.sparkSession, "spelling")
    least = vocabulary.select(F.min(F.length("word"))).first()[0] or 1
    vocabulary.withColumn("key", F.explode(F.array_distinct(_shared_parts(F.col("word"), least)))).write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > words_per_task)
    keyed = keyed.join(crowded, "key", "left")
    keyed = keyed.where("words IS NULL").select("word", "n", "key").unionByName(
        keyed.where("words IS NOT NULL").select("word", "n").distinct().withColumn("key", F.explode(_without_one_letter(F.col("word"))))
    )
    keyed.write.parquet(f"{folder}/dealt")
    keyed = spark.read.parquet(f"{folder}/dealt")
    tasks = max(1, math.ceil(keyed.count() / words_per_task))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("word").sort_values("word")
        pairs = np.array(list(LetterIndex(rows["word"].tolist()).near()), np.int64).reshape(-1, 2)
        words, counts = rows["word"].to_numpy(), rows["n"].to_numpy()
        return pd.DataFrame({"word": words[pairs[:, 0]], "near": words[pairs[:, 1]], "near_n": counts[pairs[:, 1]]})

    pairs = keyed.groupBy(F.pmod("key", F.lit(tasks))).applyInPandas(compare, "word string, near string, near_n long")
    return pairs.distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form) without cycles: the last word reached by following forms."""
    spark, folder, turn = forms.sparkSession, new_run_folder(forms.sparkSession, "roots"), 0
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/turn-0")
    while True:
        roots = spark.read.parquet(f"{folder}/turn-{turn}")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/turn-{turn + 1}")
        turn += 1


def spelling_variants(vocabulary: DataFrame, ratio: int = 10, words_per_task: int = 8_192) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row (word, n) of ``vocabulary``.

    A word's form is its near word of largest n, the first in code-point order of several,
    if that n is at least ``ratio`` times the word's own.
    """
    spark, folder = vocabulary.sparkSession, new_run_folder(vocabulary.sparkSession, "variants")
    vocabulary.select("word", "n").write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    best = near_words(vocabulary, words_per_task).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    )
    chosen = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen["form"].alias("form"), (-chosen["n"]).alias("form_n")
    ).write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
