"""Targets, flow and document choice of the source mix.  All rows are made up for the test."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from lakewarden.llm.mixing import mix_sources, route_words, sized_documents, target_words


def test_targets_share_by_weight_up_to_twice_a_source():
    assert target_words({"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 1}, share=1.5) == {"a": 150, "b": 150, "c": 150}
    # a may have 200 at most; its excess goes to b and c by weight.
    assert target_words({"a": 100, "b": 400, "c": 400}, {"a": 5, "b": 2, "c": 1}, share=1) == pytest.approx({"a": 200, "b": 1400 / 3, "c": 700 / 3})
    assert target_words({"a": 0}, {"a": 1}) == {"a": 0}
    assert target_words({}, {}) == {}


def test_flow_meets_quotas_at_the_least_cost_of_repeats():
    rnd = random.Random(1)
    for _ in range(60):
        sizes = {p: rnd.randint(0, 3) for p in rnd.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "b", "c")], 3)}
        quotas = {s: rnd.randint(0, 4) for s in "abc"}
        found = route_words(sizes, quotas, copies=2)
        cost = lambda taken: sum(max(0, n - sizes[p]) for p, n in taken.items())
        best = (0, 0)
        for words in product(*(range(2 * n + 1) for n in sizes.values())):
            taken = dict(zip(sizes, words))
            # By Hall's theorem the words can be dealt to quotas if no set of patterns holds more than its sources may have.
            fits = all(
                sum(taken[p] for p in chosen) <= sum(quotas[s] for s in {s for p in chosen for s in p})
                for chosen in ([p for p, bit in zip(sizes, bits) if bit] for bits in product((0, 1), repeat=len(sizes)))
            )
            if fits:
                best = max(best, (sum(words), -cost(taken)))
        assert (sum(found.values()), -cost(found)) == best


@pytest.mark.parametrize("rows_per_part", [50, 100_000])
def test_mix_comes_near_its_quotas_with_whole_documents(spark, rows_per_part):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(0, 40), [["a"], ["a", "b"], ["b", None]][i % 3], 1) for i in range(600)]
    rows += [(600, None, ["a"], 1), (601, "", ["b"], 1), *[(602, "same words", ["a"], 1)] * 30]
    docs = spark.createDataFrame(rows, "doc_id long, text string, from array<string>, taken int")
    quotas = {"a": 6000, "b": 3000, None: 2500}
    mixed = mix_sources(sized_documents(docs, "from"), quotas, rows_per_part=rows_per_part)
    got = mixed.collect()
    assert len(got) == len(rows)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    assert abs(sum(r.taken for r in got) - sum(quotas.values())) <= 6
    again = mix_sources(sized_documents(docs.repartition(5), "from"), quotas, rows_per_part=rows_per_part)
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in got)


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(sized_documents(docs, F.array("source")), {}).count() == 0
