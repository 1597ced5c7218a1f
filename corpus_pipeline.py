"""Cleaning a corpus step by step.

Each stage takes the session, the documents that the stage before it kept and the
folder of the exported tables.  All stages but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.llm import decontamination, near_duplicates, pieces, quality_ranking, secret_scan
from pipelens.llm.jobs import piece_model, read_table
from pipelens.session import new_run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights, cut = quality_ranking.fit_on(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_ranking.quality(F.col("text"), weights, cut, accept=0.3) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group, the one with the smallest id.

    Of rows that repeat this id one is kept, and of a group without any id one row.
    """
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    chosen = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    nameless = groups.filter("component_id is null").select("fingerprint", "group").distinct()
    if nameless.isEmpty():
        return kept
    fingerprint = near_duplicates.hex_digits(near_duplicates.fingerprint(F.col("text"), shingle_words=3))
    others = docs.filter("doc_id is null").select(F.struct("*").alias("document"), fingerprint.alias("fingerprint"))
    others = others.join(nameless, "fingerprint").dropDuplicates(["group"]).select("document.*")
    return kept.unionByName(others)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item.

    Texts stand for their documents here, so a document without an id is dropped like any other.
    """
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    leaks = decontamination.benchmark_passages(
        docs.select(text.alias("doc_id"), "text"), read_table(spark, folder, "benchmark")
    )
    leaked = leaks.select(F.col("doc_id").alias("__text")).distinct()
    return docs.withColumn("__text", text).join(leaked, "__text", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    ratios = secret_scan.train_ratios(secret_scan.labelled_strings(docs))
    cleaned = secret_scan.redact_secrets(F.col("text"), ratios)
    redacted = docs.select(F.struct("*").alias("document"), cleaned.alias("redacted"))
    changed = {"text": F.col("redacted")}
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("redacted") == F.col("document.text"), F.col("document.n_chars")).otherwise(length)
    return redacted.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's subword ids, and the text that they stand for."""
    return pieces.encode_and_decode(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written to the shared folder before the next."""
    docs = read_table(spark, folder, "documents")
    results = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
