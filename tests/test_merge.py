import pytest
from hypothesis import given, settings, strategies as st

from lakewarden.operators.dedupe import dedupe_by_key, latest_per_key
from lakewarden.operators.merge import SchemaMismatch, upsert
from tests.helpers import rows

SCHEMA = "k int, v string"


def test_merge_rules_on_duplicate_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], SCHEMA)
    source = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z")], SCHEMA)
    got = rows(upsert(target, source, ["k"]))
    assert got == rows([(1, "x"), (1, "x"), (2, "c"), (3, "y"), (None, "d"), (None, "z")])


def test_extra_source_column_ignored_missing_one_refused(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    extra = spark.createDataFrame([(1, "b", True)], "k int, v string, more boolean")
    assert rows(upsert(target, extra, ["k"])) == rows([(1, "b")])
    with pytest.raises(SchemaMismatch):
        upsert(target, spark.createDataFrame([(1,)], "k int"), ["k"])


def _model(target, source):
    """Dict model of the merge: NULL keys never match."""
    src = {k: v for k, v in source if k is not None}
    out = [(k, src[k]) if k in src else (k, v) for k, v in target]
    present = {k for k, _ in target}
    out += [(k, v) for k, v in source if k is None or k not in present]
    return out


keys = st.one_of(st.none(), st.integers(0, 5))
pairs = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c", None])), max_size=8)


@settings(max_examples=25, deadline=None)
@given(pairs, pairs)
def test_upsert_matches_dict_model(spark, target, source):
    # The source holds at most one row per non-NULL key, as after dedupe.
    seen, src = set(), []
    for k, v in source:
        if k is None or k not in seen:
            src.append((k, v))
            seen.add(k)
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(src, SCHEMA)
    assert rows(upsert(t, s, ["k"])) == rows(_model(target, src))


def test_repeating_a_batch_with_unique_keys_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    batch = spark.createDataFrame([(2, "x"), (3, "y")], SCHEMA)
    once = upsert(target, batch, ["k"])
    assert rows(upsert(once, batch, ["k"])) == rows(once)


def test_dedupe_survivor_latest_then_text_order(spark):
    df = spark.createDataFrame(
        [
            (1, 5, "f1", "zz"), (1, 7, "f1", "b"), (1, 7, "f1", "a"), (1, 7, "f0", "0"),
            (2, 1, "f", None), (2, 1, "f", "x"),
            (None, 1, "f", "n1"), (None, 2, "f", "n2"),
        ],
        "k int, at int, file string, v string",
    )
    got = rows(dedupe_by_key(df, ["k"], latest=["at", "file"]))
    assert got == rows([(1, 7, "f1", "a"), (2, 1, "f", None), (None, 2, "f", "n2")])


def test_dedupe_hot_key_matches_brute_force(spark):
    data = [(0, i % 13, f"v{i % 7}") for i in range(3000)] + [(k, k, "w") for k in range(1, 50)]
    df = spark.createDataFrame(data, "k int, at int, v string").repartition(16)
    best = {}
    for k, at, v in data:
        cur = best.get(k)
        if cur is None or at > cur[1] or (at == cur[1] and v < cur[2]):
            best[k] = (k, at, v)
    assert rows(dedupe_by_key(df, ["k"], latest=["at"])) == rows(list(best.values()))


def test_latest_per_key(spark):
    df = spark.createDataFrame([("a", 1, 1, "old"), ("a", 2, 0, "new"), ("b", 1, 1, "only")], "id string, t int, f int, x string")
    assert rows(latest_per_key(df, ["id"], ["t", "f"])) == rows([("a", 2, 0, "new"), ("b", 1, 1, "only")])


def test_a_wide_merge_is_built_in_few_calls_to_spark(spark, monkeypatch):
    table = spark.range(3).selectExpr("id", *[f"id AS c{i}" for i in range(100)])
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    merged = upsert(table, table, ["id"])
    assert len(calls) < 4000
    assert rows(merged) == rows(table)
