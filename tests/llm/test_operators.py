"""Training-data operators against brute force, on small rows with nulls, repeats and clashing columns.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakewarden.llm import decontamination, packing, personal_data, quality, repeated_text
from lakewarden.llm import sharding, toxicity, url_rules, warc

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "vim", "dar") for c in ("", "a", "os", "eth")]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with copies, near copies, an empty and a NULL text, and columns named like results."""
    long = prose(1, 300)
    near = long.split()
    near[150] = "changed"
    texts = [long, long, " ".join(near), prose(2, 60), "", None, "one", prose(3, 5000), "ünï " * 40, prose(4, 40) + " " + long[:400]]
    rows = [(i, t, "x", 0, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, n_chars long, kind string").cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_url_rules_match_brute_force(spark):
    rules = [("net", "/", "block"), ("a.net", "/x/", "allow"), ("a.net", "/x/y", "block"), ("org", "/", "allow")]
    urls = ["http://A.net/x/1", "http://b.a.net/x/y2?q", "https://ba.net/x/", "http://a.net", "no url", None, "http://c.org/#f"] * 2
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), keys_per_range=3)
    got = {r.page_id: r for r in found.collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits, default=(0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *want[1:])


def test_archives_return_every_page(spark, workdir):
    html = ["<p>same</p>" * 50, None, "<p>é</p>", "<p>same</p>" * 50, "", "x\r\n\r\ny" * 9]
    pages = spark.createDataFrame([(i, f"http://h/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    written = warc.write_archives(pages, f"{workdir}/warc")
    written.write.parquet(f"{workdir}/written")
    got = {r.page_id: r for r in warc.read_archives(spark, spark.read.parquet(f"{workdir}/written"), f"{workdir}/warc").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        0: ("revisit", 3), 1: ("revisit", 4), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    for i, h in enumerate(html):
        assert got[i].payload_bytes == len((h or "").encode())
        if got[i].record_type == "response":
            assert bytes(got[i].payload) == (h or "").encode()


def test_packing_is_gapless_and_near_its_bound(docs):
    pieces = packing.token_pieces(docs, TOKENIZER, length=512)
    for per_partition in (4, 1000):
        packed = packing.pack_pieces(pieces, 512, per_partition).collect()
        assert Counter((r.doc_id, r.piece) for r in packed) == Counter((r.doc_id, r.piece) for r in pieces.collect())
        bins = {}
        for r in packed:
            bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        for parts in bins.values():
            ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
            assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
        assert len(bins) <= packing.least_bins(np.array([r.length for r in packed]), 512) + 2


def test_bound_never_exceeds_a_packing():
    rnd = np.random.default_rng(0)
    for _ in range(50):
        sizes = rnd.integers(1, 101, 40)
        assert packing.least_bins(sizes, 100) <= packing.best_fit_decreasing(sizes, 100)[0].max() + 1 + 1e-9


def repeats(texts: dict[int, bytes], length: int = 100) -> dict[int, tuple[int, str]]:
    seen, out = set(), {}
    for i in sorted(texts):
        text, mark = texts[i], bytearray(len(texts[i]))
        for at in range(len(text) - length + 1):
            part = text[at : at + length]
            if part in seen:
                mark[at : at + length] = b"\1" * length
            seen.add(part)
        out[i] = (sum(mark), hashlib.sha256(bytes(c for c, m in zip(text, mark) if not m)).hexdigest())
    return out


def test_repeated_text_matches_brute_force(docs):
    got = by_id(repeated_text.remove_repeated_text(docs))
    want = repeats({i: (r.text or "").encode() for i, r in by_id(docs).items()})
    assert {i: (r.n_removed, r.kept_sha256) for i, r in got.items()} == want
    assert all(hashlib.sha256(bytes(r.kept)).hexdigest() == r.kept_sha256 for r in got.values())


def test_shards_are_even_and_gapless(spark, docs):
    rows = sharding.shuffle_to_shards(docs.union(docs), 3, rows_per_block=4).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(3)}
    assert sorted(map(len, shards.values())) == [6, 7, 7]
    assert all(slots == list(range(len(slots))) for slots in shards.values())


def test_hypergeometric_draws_have_the_right_mean():
    rng = random.Random(0)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.1 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.25


def test_toxicity_learns_an_insult(spark):
    rows = [(i, prose(i, 60) + (" dolt fool" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)] + [(600, None, 0), (601, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 400"))
    scores = by_id(toxicity.score_toxicity(table, model))
    right = [(scores[i].score >= 0.7) == bool(t) for i, _, t in rows[400:600]]
    assert np.mean(right) > 0.95 and scores[600].score == scores[601].score
    none = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").where("false"))
    assert max(r.score for r in toxicity.score_toxicity(table, none).collect()) < 1e-6


def test_toxicity_knows_rare_insults_beside_many_words(spark):
    many = " ".join(f"w{n}" for n in range(110_000))
    rows = [(i, f"{many} {prose(i, 9)}", 0) for i in range(24)] + [(i, prose(i, 60) + " dolt fool", 1) for i in range(24, 36)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert {"dolt", "fool", "w0", "w109999"} <= model.ids.keys()
    assert model.evidence("what a dolt fool") > 0 > model.evidence("w5 w6 w7")


def test_toxicity_counts_repeats_once_in_each_passage():
    rnd = np.random.default_rng(0)
    for n, size in ((1, 1), (7, 7), (40, 7), (60, 50)):
        ids, values = rnd.integers(0, 9, n), rnd.normal(size=n)
        want = [sum(values[i] for i in range(s, s + size) if ids[i] not in ids[s:i]) for s in range(n - size + 1)]
        assert np.allclose(toxicity.passage_sums(ids, values, size), want)
    insults = ["dolt", "fool", "oaf", "lout"]
    model = toxicity.ToxicityModel({w: i for i, w in enumerate(insults, 1)}, np.array([0.0, 1, 1, 1, 1]), np.array([]), np.array([]))
    scattered = " ".join(f"{w} {prose(i, 80)}" for i, w in enumerate(insults))
    dense = f"{prose(8, 60)} {' '.join(insults)} {prose(9, 60)}"
    assert model.evidence(f"{scattered} {dense}") == pytest.approx(model.evidence(dense)) == pytest.approx(4 / 50)


def test_quality_ledger_and_ablation(spark, docs):
    ledger = quality.rule_ledger(docs)
    rows = by_id(ledger)
    assert (rows[5].n_words, rows[5].failures & 1) == (0, 1)
    assert rows[8].n_words == 40 and rows[8].n_repeat_words == 40 and rows[8].word_chars == 120
    counts = {r.rule: (r.failed, r.only_this) for r in quality.ablation(ledger, 1).collect()}
    assert counts["few_words"] == (3, 3) and counts["repeated_phrases"] == (1, 1)


def test_benchmark_passages_with_edits(spark):
    item = prose(9, 30)
    edited = item[:50] + "#" + item[51:120] + item[121:]
    texts = [prose(1, 200) + " " + item.upper() + "\n" + prose(2, 50), "é " + edited, prose(3, 900), None, "", item[:60]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(table, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 7, 0), (1, 7, 2)]
    exact = next(r for r in found if r.doc_id == 0)
    assert texts[0][exact.start : exact.end].lower() == item


def test_benchmark_passages_in_capitals_of_any_script():
    items = [(1, "où l'été dernier, à la forêt, élève et maître étaient très âgés, près du château"),
             (2, "straße und größe: die süße maß außen weiß, daß große füße heiß laufen müssen"),
             (3, "ılık rüzgâr kıyıda ışıldayan kırık kayığı yavaşça salladı, kız ığıl ığıl baktı"),
             (4, "στο τέλος της ημέρας όλοι οι φίλοι γύρισαν κουρασμένοι στους δρόμους της πόλης")]
    index = decontamination.BenchmarkIndex(items, 0.05, 40)
    for name, item in items:
        for same in (item, item.upper(), item.title()):
            text = f"İÉß {prose(name, 30)} ẞ {same} ÀÉ"
            start = text.index(same)
            assert index.search(text) == [(name, start, start + len(same), 0)]


def test_personal_data_by_form_and_context(spark):
    ids = [f"AB{n}CD{n}" for n in range(1000, 1012)]
    texts = [f"Mail ann{n}@mail.example.org or call +1 (555) 010-{1000 + n}." for n in range(3)]
    ids[1:3] = ["123-45-6789", "EMP-48213"]
    texts += [f"é key = {'0a' * 16}{n:08d} end" for n in range(60)] + [f"key = {i} end" for i in ids]
    texts += ["4111 1111 1111 1111 and 4111 1111 1111 1112, 10.0.0.256 or 10.0.0.255", None, "", "1 " * 20000, "a" * 50000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(table))
    pieces = {i: [(s.kind, texts[i][s.start : s.end]) for s in r.spans] for i, r in got.items()}
    assert pieces[1] == [("email", "ann1@mail.example.org"), ("phone", "+1 (555) 010-1001")]
    assert pieces[75] == [("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert [pieces[n] for n in (63, 64, 65)] == [[("id", i)] for i in ids[:3]] and pieces[76] == pieces[77] == pieces[79] == []


def test_places_of_many_identifiers(spark):
    text = " é ".join(f"c{n}-x/{n % 7}" for n in range(40_000)) + " a-b-c no--5"
    table = spark.createDataFrame([(text,)], "text string")
    spans = table.select(personal_data.spans_of(F.col("text"), personal_data.IDENTIFIER).alias("s")).first().s
    want = [(m.start(), m.end()) for m in re.finditer(r"c\d+-x/\d|5$", text)]
    assert [(s.start, s.end) for s in spans] == want and all(text[s.start : s.end] == s.value for s in spans)


def test_pipeline_stages_take_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, folder).columns == table.columns
        assert stage(spark, table.limit(0), folder).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, table.limit(0), folder).count() == 0
