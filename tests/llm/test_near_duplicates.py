"""Near duplicates against comparing every two documents; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from lakewarden.llm import near_duplicates


def edited(rnd: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for at in rnd.sample(range(len(words)), edits):
        words[at] = f"x{rnd.randrange(10**6)}"
    return " ".join(words)


def five_grams(text: str | None) -> frozenset:
    words = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def compare_all(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Class and number of links of every document, from every two documents."""
    sets = {i: five_grams(t) for i, t in texts.items()}
    near = {i: [j for j, b in sets.items() if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in sets.items()}
    root = {}
    for i in sorted(texts):
        stack = [i]
        while stack:
            j = stack.pop()
            if j not in root:
                root[j] = i
                stack += near[j]
    return {i: (root[i], len(near[i])) for i in texts}


@pytest.mark.parametrize("chunk_sets", [500, 12])
def test_links_and_classes_match_comparing_all(spark, chunk_sets):
    rnd = random.Random(5)
    texts = ["", None, "one", "One!", "- -", "a b c d e f"]
    for family in range(12):
        base = [f"w{rnd.randrange(9999)}" for _ in range(rnd.choice([60, 200, 400]))]
        texts += [" ".join(base)] * (family % 3)
        texts += [edited(rnd, base, rnd.randrange(len(base) // 25)) for _ in range(60 if family < 3 else 4)]
    rnd.shuffle(texts)
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int, family int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(table, chunk_sets=chunk_sets).collect()}
    assert got == compare_all(dict(enumerate(texts)))


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_forest_reaches_its_recall_at_the_threshold():
    forest, rng = near_duplicates.Forest(), np.random.default_rng(3)
    depth, met = forest.matched_depth(0.8, 0.999), 0
    for _ in range(3000):
        grams = rng.integers(0, 2**63, 100, dtype=np.uint64)
        a, b = forest.labels(grams[:90]), forest.labels(grams[10:])  # 80 of 100 grams shared
        met += (a[:, :depth] == b[:, :depth]).all(1).any()
    assert met >= 0.998 * 3000
