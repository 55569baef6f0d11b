"""Spelling variants against comparing every two words.  All words are made up for the test."""

import random

import pytest

from lakewarden.llm.spelling import count_words, spelling_variants


def one_edit(x: str, y: str) -> bool:
    if x == y or abs(len(x) - len(y)) > 1:
        return False
    if len(x) > len(y):
        x, y = y, x
    i = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), len(x))
    return x[i + 1 :] == y[i + 1 :] if len(x) == len(y) else x[i:] == y[i + 1 :]


@pytest.mark.parametrize("words_per_task", [20, 8_192])
def test_variants_match_comparing_all_words(spark, words_per_task):
    rnd = random.Random(4)
    counts = {"".join(rnd.choice("abÿ") for _ in range(rnd.randint(7, 9))): 10 ** rnd.randint(0, 4) + rnd.randint(0, 3) for _ in range(600)}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    vocabulary = spark.createDataFrame([(n, w, "x") for w, n in counts.items()], "n long, word string, form string")
    got = spelling_variants(vocabulary, words_per_task=words_per_task).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len(got) == len(counts)


def test_words_are_runs_of_latin_letters_of_whole_texts(spark):
    texts = ["Example_example 4example", "ÉCOLIERS écoliers", "short " * 9, None, "", "x" * 100_000, "x" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {tuple(r) for r in count_words(docs).collect()} == {("example", 3), ("x" * 100_000, 2)}
    assert {tuple(r) for r in count_words(docs, min_count=1).collect()} == {("example", 3), ("x" * 100_000, 2), ("Écoliers", 1), ("écoliers", 1)}


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
