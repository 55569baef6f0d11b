"""Turn crawled documents into packed training sequences, stage by stage.

Every stage takes what its predecessor kept and is stored before the next one
starts, so a failed run resumes from the last stored stage.  All stages but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.decontamination import find_benchmark_passages
from lakewarden.llm.near_duplicates import near_duplicates
from lakewarden.llm.packing import pack_pieces, token_pieces
from lakewarden.llm.personal_data import find_personal_data, mask_spans
from lakewarden.llm.queries import held_out
from lakewarden.llm.toxicity import fit_toxicity, score_toxicity
from lakewarden.session import new_run_folder, source_path

TOXIC = 0.7


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more."""
    labels = spark.read.parquet(source_path(sf_dir, "labels")).where(~held_out())
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return docs.join(scores.where(F.col("score") >= TOXIC).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every class of near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = find_benchmark_passages(docs, spark.read.parquet(source_path(sf_dir, "benchmark")))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def with_personal_data_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as ``[email]``, and count the characters anew."""
    found = (
        find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
        .select(F.col("doc_id").alias("found_id"), "text_hash", "spans")
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("text_hash"))
    masked = F.when(F.col("spans").isNull(), F.col("text")).otherwise(mask_spans(F.col("text"), F.col("spans")))
    changed = docs.join(found, same, "left").withColumn("text", masked)
    return changed.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", with_personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir`` and return the packed pieces."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{n}")
        docs = spark.read.parquet(f"{folder}/stage-{n}")
    return docs
