"""Allow and block rules for URLs.

A rule names a host and the start of a path.  It fits a URL whose host is that
host or one of its subdomains and whose path starts with the rule's path.  Each
URL is expanded into the host suffixes and path prefixes that a rule could
name, these are joined with the rules on a short prefix of their SHA-256
digests, and the full digests confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipelens.llm.texts import lower_ascii

# Hex digits of a digest that the join compares: four bytes.
KEY_DIGITS = 8


def url_host(url: Column) -> Column:
    """The host in lower case; empty for a null URL and for one without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty where the host is missing."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str, url_column: str, default: str = "allow") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  The
    longest rule that fits decides; of two equally long ones the one with the
    longer host, then a blocking one.  Where none fits, ``rule`` is null and the
    verdict is ``default``.  Rules without a host are ignored, a null path is
    empty.  Repeated pages are all returned.
    """
    rules = rules.filter(F.col("host").isNotNull()).select(
        lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    # However many rules there are, they have few combinations of host labels and path length.
    shapes = rules.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    longest = max((s.chars for s in shapes), default=0)

    judged = pages.select(
        F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    ).withColumn("path_start", F.left("path", F.lit(longest)))
    if not shapes:
        return judged.select(
            id_column, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")
        )

    expressions = [
        F.when(
            (_labels(F.col("host")) >= s.labels) & (F.length("path_start") >= s.chars),
            F.concat(F.substring_index("host", ".", -s.labels), F.left("path_start", F.lit(s.chars))),
        )
        for s in shapes
    ]
    # A busy host's pages share few path starts, so they shrink to few rows before the join.
    expanded = (
        judged.select("host", "path_start")
        .distinct()
        .select("host", "path_start", F.explode(F.array_compact(F.array(*expressions))).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("key", F.left("digest", F.lit(KEY_DIGITS)))
    )
    keyed = rules.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_chars"),
        "verdict",
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
    ).withColumn("key", F.left("rule_digest", F.lit(KEY_DIGITS)))
    precedence = F.struct(
        F.length("rule").alias("chars"), "host_chars", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"
    )
    best = (
        expanded.join(keyed, "key")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path_start")
        .agg(F.max(precedence).alias("best"))
    )
    return judged.join(best, ["host", "path_start"], "left").select(
        id_column,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
