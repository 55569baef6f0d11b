"""Jobs over a folder of crawled tables: each applies one operator to a whole table.

Every function takes ``(spark, folder)``; the folder holds ``pages.parquet``,
``documents.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm import decontamination, mixing, packing, quality, sharding, token_alignment, toxicity, url_rules, warc
from lakewarden.llm.near_duplicates import near_duplicates
from lakewarden.llm.personal_data import find_personal_data
from lakewarden.llm.repeated_text import remove_repeated_text
from lakewarden.session import new_run_folder, source_path

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(folder, name))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, storing equal payloads once, and list what the archives hold."""
    run = new_run_folder(spark, "warc")
    written = warc.write_archives(_table(spark, folder, "pages"), f"{run}/archives")
    written.write.parquet(f"{run}/written")
    records = warc.read_archives(spark, spark.read.parquet(f"{run}/written"), f"{run}/archives", payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's tokens into as few sequences of 4096 as can be."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(_table(spark, folder, "documents"), tokenizer))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents uniformly into 40 shards whose row counts differ by at most one."""
    return sharding.shuffle_to_shards(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document by the quality rules and tell which the current policy keeps."""
    ledger = quality.rule_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(1)).alias("base_failed"), quality.passes(2).alias("kept"), "failures",
    )


def held_out(id_col: str = "doc_id"):
    """Documents whose labels no model may learn from."""
    return F.pmod(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")), F.lit(3)) == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with models learnt from labels that are not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places by form, and identifiers found by context."""
    found = find_personal_data(_table(spark, folder, "documents"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(line(F.col("base")), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(_table(spark, folder, "documents"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when passages of 100 bytes that occur earlier are removed."""
    return remove_repeated_text(_table(spark, folder, "documents"), keep_text=False)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's groups of tokens by two tokenizers, and how well the corpus supports their links."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), *files)
    return token_alignment.link_support(aligned, token_alignment.link_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, the sources weighing 5, 2, 1, 5, 2, 1 and so on."""
    sized = mixing.sized_documents(_table(spark, folder, "documents"), F.array("source"))
    sizes = {r.source: r.size for r in sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()}
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    targets = mixing.target_words(sizes, weights, share=1.5, most=2)
    mixed = mixing.mix_sources(sized, {s: round(words) for s, words in targets.items()})
    wanted = spark.createDataFrame([(s, n, float(targets[s])) for s, n in sizes.items()], "source string, source_size long, target double")
    return mixed.join(wanted, F.col("sources")[0].eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken")
