"""The corpus jobs over a folder of exported tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.llm import (
    decontamination,
    filter_audit,
    importance,
    language_model,
    near_duplicates,
    personal_data,
    pieces,
    quality_ranking,
    quality_rules,
    secret_scan,
    toxicity,
    url_rules,
    warc,
    word_counts,
)
from pipelens.llm.texts import fold
from pipelens.session import new_run_folder
from pipelens.sources.exports import export_path

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(export_path(folder, name))


def piece_model() -> bytes:
    """The vocabulary of merges in the folder that ``TOKENIZER_DIR`` names (half a megabyte)."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the rule that fits it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules, "page_id", "url")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and group of near duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return quality_rules.judge_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), stratum="lang"
    )


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets: counts by known format, a digest of those, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.train_ratios(secret_scan.labelled_strings(docs))

    def count(kind: int):
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long")

    return secret_scan.find_secrets(docs, ratios).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.describe_spans(F.col("known")), 256).alias("base_sha256"),
        secret_scan.describe_spans(F.col("secrets")).alias("spans"),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic; labels of the held-out fifth are not used."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(fold(F.col("doc_id")) != 0)
    model = toxicity.train_on(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; labels of the held-out fifth are not used."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(fold(F.col("doc_id")) != 0)
    weights, cut = quality_ranking.fit_on(docs, labels)
    scored = docs.select("doc_id", quality_ranking.quality(F.col("text"), weights, cut, accept=0.3).alias("score"))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as an archive holds it, after writing the archive to the shared folder."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    archive = new_run_folder(spark, "archive")
    warc.write_archive(pages, archive)
    return warc.read_archive(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of ids, and digests of the ids and of the text decoded from them."""
    encoded = pieces.encode_and_decode(read_table(spark, folder, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability by word counts and by the attention model, both learnt from four fifths."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id")) == 1
    training = docs.filter(~held_out)
    counts = word_counts.count_words(training)
    model = language_model.train(training, counts, piece_model())
    return language_model.score_texts(docs, counts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data: counts of the kinds known by pattern, a digest of those, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda span: span["kind"] < personal_data.PATTERN_KINDS)

    def count(kind: int):
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS[: personal_data.PATTERN_KINDS])],
        F.sha2(personal_data.describe_spans(known), 256).alias("base_sha256"),
        personal_data.describe_spans(F.col("found")).alias("spans"),
    )


def draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight towards the benchmark's texts and, if drawn, its rank."""
    drawn = importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes from each source, for every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
