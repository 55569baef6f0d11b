"""Score documents for toxicity with two Kneser-Ney language models.

One bigram model is learnt from toxic texts and one from ordinary texts.  Both
discount their counts and back off to word counts of their own class and from
there to the contexts shared by both classes.  Counts are of texts, not of
occurrences, and of a log-likelihood ratio only the part that chance cannot
explain is used, so rare expressions weigh little.  A passage is scored by the difference
of its log-likelihoods divided by its words; a document by its most toxic
passage, so length does not hide an insult.  A logistic curve fitted on texts
kept out of the counts turns that into a probability.

The models are learnt from at most ``max_labels`` labelled documents, each
distinct text once, and know every word and pair that ``LEAST_TEXTS`` of them
hold, however many these are.  Pairs that tell no more than their second word
are left out of what is sent to every task, which changes no score.

Defined results: NULL and empty texts have no evidence and get the curve's
value at zero.  Without labels of both classes every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISCOUNT = 0.75
#: Standard errors by which a word's evidence must exceed zero to count.
ERRORS = 2.0
#: Texts that must hold a word or pair before it counts, whatever the number of texts.
LEAST_TEXTS = 3
_WORD = re.compile(r"\w+")


def passage_sums(ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``values`` in every passage of ``size`` words, each word counted where it first occurs in the passage.

    A word repeated over and over is no further evidence.
    """
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    before = np.full(len(ids), -1)
    before[order[1:][same]] = order[:-1][same]
    # A word counts in the passages that start after its previous occurrence, and hold it.
    at, last = np.arange(len(ids)), len(ids) - size
    first = np.maximum(before, at - size) + 1
    counts = first <= last
    change = np.bincount(first[counts], values[counts], last + 2)
    change -= np.bincount(np.minimum(at, last)[counts] + 1, values[counts], last + 2)
    return np.cumsum(change)[:-1]


@dataclass
class ToxicityModel:
    """Evidence for toxicity per word and pair, and the curve to a probability.

    ``ids`` maps words to 1, 2, ...; 0 is any other word.  ``pairs`` holds
    ``previous * len(word) + word`` in order, with the evidence of each pair; any other
    pair has the evidence of its second word.
    """

    ids: dict[str, int]
    word: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    passage_words: int = 50

    def evidence(self, text: str) -> float:
        """Greatest mean log-likelihood ratio of a passage of the text."""
        found = _WORD.findall(text.lower())
        if not found or not len(self.word):
            return 0.0
        ids = np.fromiter(map(self.ids.get, found, [0] * len(found)), np.int64, len(found))
        ratio = self.word[ids]
        if len(ids) > 1 and len(self.pairs):
            keys = ids[:-1] * len(self.word) + ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = self.pairs[at] == keys
            ratio[1:][known] = self.pair[at[known]]
        size = min(len(ids), self.passage_words)
        return float(passage_sums(ids, ratio, size).max() / max(size, self.passage_words // 4))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -30, 30)))


def _count_ngrams(texts: DataFrame, ids: dict[str, int] | None) -> DataFrame:
    """Toxic and ordinary texts that hold each word or, given word ids, each pair of known words.

    The empty word counts all texts.
    A pair is its first id times the number of ids plus its second; second id 0 sums up all
    pairs of a first id.  Each batch is counted before it is shuffled.
    """

    n = len(ids or ()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = _WORD.findall(text.lower())
                if ids is None:
                    counts[toxic].update({"", *found})
                    continue
                known = [ids.get(w, 0) for w in found]
                pairs = {(a, b) for a, b in zip(known, known[1:]) if a}
                counts[toxic].update(a * n + b for a, b in pairs if b)
                counts[toxic].update(a * n for a, _ in pairs)
            keys = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string() if ids is None else pa.int64()),
                 *(pa.array([c[k] for k in keys], pa.int64()) for c in (counts[1], counts[0]))],
                names=["gram", "toxic", "ordinary"],
            )

    kind = "string" if ids is None else "long"
    return (
        texts.mapInArrow(count, f"gram {kind}, toxic long, ordinary long")
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


def _known(counts: DataFrame) -> pd.DataFrame:
    """All grams that enough texts hold, in the order of the grams."""
    return counts.where(F.col("toxic") + F.col("ordinary") >= LEAST_TEXTS).toArrow().to_pandas().sort_values("gram", ignore_index=True)


def _rates(counts: np.ndarray, texts: float, free: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Discounted share of a class's texts per expression, plus the shared freed mass times ``fallback``."""
    return np.maximum(counts - DISCOUNT, 0) / texts + free * fallback


def _seen(toxic, ordinary, of_toxic, of_ordinary) -> np.ndarray:
    """Log ratio of the shares of both classes' texts by counts alone, with half a text added to each."""
    return np.log((np.asarray(toxic) + 0.5) / (np.asarray(of_toxic) + 1)) - np.log((np.asarray(ordinary) + 0.5) / (np.asarray(of_ordinary) + 1))


def _sure(ratio: np.ndarray, seen: np.ndarray, *texts: pd.Series) -> np.ndarray:
    """The part of a log ratio beyond what chance explains, given the numbers of texts it rests on.

    A class that lacks a rare expression may have a tiny probability by its model alone, so the
    ratio counts only as far as the texts ``seen`` bear it out.
    """
    error = np.sqrt(sum(1 / (n.to_numpy(float) + 0.5) for n in texts))
    borne_out = np.where(ratio * seen > 0, np.minimum(np.abs(ratio), np.abs(seen)), 0)
    return np.sign(ratio) * np.maximum(borne_out - ERRORS * error, 0)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps with a weak pull to zero."""
    x = np.stack([evidence, np.ones_like(evidence)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-3 * beta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    max_labels: int = 200_000,
) -> ToxicityModel:
    """Learn from ``labels`` (the id column and toxic, 0 or 1) and the texts of ``docs``."""
    chosen = (
        labels.where("toxic IN (0, 1)").select(F.col(id_col).alias("__id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("__id"), "__id").limit(max_labels)
    )
    given = docs.select(F.col(id_col).alias("__id"), F.col(text).alias("text")).where("text <> ''")
    once = (
        given.join(F.broadcast(chosen), "__id").groupBy(F.xxhash64("text"))
        .agg(F.min_by(F.struct("__id", "toxic"), "__id").alias("first")).select("first.*")
    )
    known = given.join(F.broadcast(once), "__id").withColumn("held", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    texts = known.where("NOT held").select("text", "toxic")
    words = _known(_count_ngrams(texts, None))
    none, all_texts = np.array([]), words[words["gram"] == ""]
    words = words[words["gram"] != ""]
    if not words["toxic"].sum() or not words["ordinary"].sum():
        return ToxicityModel({}, none, none, none, 0.0, -30.0)
    ids = {w: i for i, w in enumerate(words["gram"], 1)}
    n = len(ids) + 1
    pairs = _known(_count_ngrams(texts, ids))
    keys = pairs["gram"].to_numpy(np.int64)
    sums = keys % n == 0
    totals, pairs, keys = pairs[sums].set_index(keys[sums] // n), pairs[~sums], keys[~sums]
    before, after = keys // n, keys % n
    totals = totals.reindex(range(n), fill_value=0)
    # The mass that discounting frees is taken from both classes together, so that
    # the smaller class does not lean on the shared counts more than the other.
    contexts = np.bincount(after, minlength=n) + 0.5
    freed = np.minimum(words["toxic"] + words["ordinary"], DISCOUNT).sum() / all_texts[["toxic", "ordinary"]].to_numpy().sum()
    kept = np.maximum(pairs["toxic"] + pairs["ordinary"] - DISCOUNT, 0)
    free = np.clip(1 - np.bincount(before, kept, n) / np.maximum(totals["toxic"] + totals["ordinary"], 1), 0.01, 1).to_numpy()
    log_word, log_pair = [], []
    for side in ("toxic", "ordinary"):
        p = _rates(np.concatenate([[0.0], words[side]]), float(all_texts[side].iloc[0]), freed, contexts / contexts.sum())
        log_word.append(np.log(p))
        total = np.maximum(totals[side].to_numpy(float), 1.0)[before]
        log_pair.append(np.log(_rates(pairs[side].to_numpy(float), total, free[before], p[after] / p.sum())))
    word, pair = log_word[0] - log_word[1], log_pair[0] - log_pair[1]
    # A pair adds to the evidence of its second word, as far as both classes know its first.
    before_totals = totals.iloc[before]
    seen_word = _seen(words["toxic"], words["ordinary"], all_texts["toxic"].iloc[0], all_texts["ordinary"].iloc[0])
    counts = pairs["toxic"], pairs["ordinary"], before_totals["toxic"], before_totals["ordinary"]
    pair = _sure(pair - word[after], _seen(*counts) - seen_word[after - 1], *counts)
    word[1:] = _sure(word[1:], seen_word, words["toxic"], words["ordinary"])
    word[0] = 0.0
    telling = pair != 0
    model = ToxicityModel(ids, word, keys[telling], (pair + word[after])[telling])
    held = (
        _evidence(known.where("held"), "toxic", "text", model)
        .groupBy("id", F.round("evidence", 3).alias("evidence")).count().toArrow().to_pandas()
    )
    if held["id"].nunique() == 2:
        model.slope, model.shift = _fit_curve(*(held[c].to_numpy(float) for c in ("evidence", "id", "count")))
    return model


def _evidence(docs: DataFrame, id_col: str, text: str, model: ToxicityModel) -> DataFrame:
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("evidence", T.DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.evidence(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=schema.names)

    return docs.select(F.col(id_col), F.coalesce(text, F.lit(""))).mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The id column and a score from 0 to 1 for every document."""
    at = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("evidence") * model.slope + model.shift))
    return _evidence(docs, id_col, text, model).select(F.col("id").alias(id_col), (1 / (1 + F.exp(-at))).alias("score"))
