"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when one of its figures exceeds a cutoff.  Labelled documents
are divided in two.  One half suggests a cutoff for each rule and stratum.  On the other
half all rules of a stratum are tested together: their cutoffs are lowered step by step
towards the suggested ones, as long as an exact binomial test shows that the rules
together reject at most a given share of good documents.  The first failure ends the
steps, so they need no correction of their own; the error level is divided among the
strata, so all guarantees hold together with the stated confidence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipelens.llm.texts import durable, fold, split_words

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Figures between 0 and 1, by the name of the rule that limits them.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
# Cutoffs are multiples of one in so many.
STEPS = 50


def text_figures(docs: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and counts over each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals``
    (A to Z), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line) and ``n_repeat_words`` (words inside a run of three that occurs
    again in the text).  All are 0 for a null or empty text.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(*keep, text.alias("text"), split_words(F.col("text")).alias("words"))
    # Three words at a time, as a hash and a position; sorting brings equal ones together.
    runs = F.transform(
        "words",
        lambda word, k: F.struct(
            F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)).alias("run"), k.alias("at")
        ),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\x0c\r")) != "")
    counted = words.select(
        *keep,
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).alias("n_capitals"),
        lines.alias("lines"),
        F.sort_array(F.slice(runs, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("runs"),
    )

    def equals(run: Column, other: Column) -> Column:
        return F.coalesce(run["run"] == F.get("runs", other)["run"], F.lit(False))

    repeated = F.filter("runs", lambda run, k: equals(run, k - 1) | equals(run, k + 1))["at"]
    counted = counted.withColumn("repeated", repeated)
    covered = F.array_distinct(
        F.concat("repeated", F.transform("repeated", lambda k: k + 1), F.transform("repeated", lambda k: k + 2))
    )
    return counted.select(
        *keep,
        *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_capitals")),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    )


def _log_gamma(x: Column) -> Column:
    """Stirling's series after a shift by eight, exact to about 15 digits for x >= 1."""
    z = x + 8
    shift = sum((F.log(x + k) for k in range(1, 8)), F.log(x))
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series - shift


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """The chance of ``hits`` or fewer in ``trials`` of a given ``rate``, for hits <= rate * trials.

    Terms are added from the largest down.  Beyond the last one added they are
    too small to change a double.
    """
    hits, trials = hits.cast("double"), trials.cast("double")
    largest = F.exp(
        _log_gamma(trials + 1)
        - _log_gamma(hits + 1)
        - _log_gamma(trials - hits + 1)
        + hits * math.log(rate)
        + (trials - hits) * math.log1p(-rate)
    )
    count = F.least(hits, F.ceil(60 + 12 * F.sqrt(hits))).cast("int")
    start = F.struct(largest.alias("term"), largest.alias("total"))

    def add(so_far: Column, k: Column) -> Column:
        term = so_far["term"] * (hits - k + 1) * (1 - rate) / ((trials - hits + k) * rate)
        return F.struct(term.alias("term"), (so_far["total"] + term).alias("total"))

    steps = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, add)["total"]


def suggested_cutoffs(labelled: DataFrame, false_rejections: float) -> DataFrame:
    """``stratum``, ``rule``, ``cutoff``: for each rule the one with the fewest wrong verdicts.

    Only cutoffs that reject at most ``false_rejections`` of the good documents here are considered.
    """
    figures = F.array(*(F.struct(F.lit(name).alias("rule"), F.expr(value).alias("value")) for name, value in RULES.items()))
    # A document is rejected by every cutoff below its figure.
    step = F.greatest(F.lit(0), F.ceil(F.coalesce("figure.value", F.lit(0.0)) * STEPS) - 1).cast("int")
    counts = (
        labelled.select("stratum", "good", F.explode(figures).alias("figure"))
        .groupBy("stratum", F.col("figure.rule").alias("rule"), step.alias("step"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    from_here = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    rejected = counts.select(
        "stratum",
        "rule",
        "step",
        F.sum("good").over(Window.partitionBy("stratum", "rule")).alias("trials"),
        F.sum("good").over(from_here).alias("good"),
        F.sum("bad").over(from_here).alias("bad"),
    )
    # The cutoff of 1 rejects nothing.
    best = F.max_by("step", F.struct(F.col("bad") - F.col("good"), "step"))
    useful = (F.col("good") <= false_rejections * F.col("trials")) & (F.col("bad") > F.col("good"))
    return rejected.filter(useful).groupBy("stratum", "rule").agg((best / STEPS).alias("cutoff"))


def controlled_cutoffs(holdout: DataFrame, false_rejections: float = 0.03, error: float = 0.05) -> DataFrame:
    """``stratum``, ``rule``, ``cutoff``: useful cutoffs that are safe together.

    ``holdout`` has ``doc_id``, the figures of labelled documents, their ``stratum`` and
    whether they are ``good``.  With confidence ``1 - error``, the rules together reject
    no more than ``false_rejections`` of any stratum's good documents.  A stratum with
    too few good documents to show anything has no cutoffs, and its rules reject nothing.
    """
    half = fold(F.col("doc_id"), 2)
    suggested = suggested_cutoffs(holdout.filter(half == 0), false_rejections)
    limits = suggested.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    tested = holdout.filter((half == 1) & F.col("good")).join(F.broadcast(limits), "stratum")
    # How far, in steps from the suggested cutoffs up to 1, a document is still rejected by some rule.
    excess = [
        F.coalesce((F.expr(value) - F.col("limits")[name]) / (1 - F.col("limits")[name]), F.lit(0.0))
        for name, value in RULES.items()
    ]
    reach = F.ceil(STEPS * F.greatest(F.lit(0.0), *excess)).cast("int")
    per_reach = tested.groupBy("stratum", reach.alias("reach")).agg(F.count("*").alias("n"))
    by_stratum = per_reach.groupBy("stratum").agg(
        F.sum("n").alias("trials"), F.collect_list(F.struct("reach", "n")).alias("counts")
    )
    strata = holdout.agg(F.count_distinct("stratum")).scalar()
    steps = by_stratum.select("*", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("step"))
    hits = F.aggregate(
        F.filter("counts", lambda c: c["reach"] > F.col("step")), F.lit(0).cast("long"), lambda total, c: total + c["n"]
    )
    tried = steps.withColumn("hits", hits)
    passes = (F.col("hits") <= false_rejections * F.col("trials")) & (
        binomial_tail(F.col("hits"), F.col("trials"), false_rejections) <= error / strata
    )
    # The lower the step, the more is rejected, so all steps that pass lie above those that fail.
    lowest = tried.filter(passes).groupBy("stratum").agg((F.min("step") / STEPS).alias("raised"))
    return suggested.join(F.broadcast(lowest), "stratum").select(
        "stratum", "rule", (F.col("cutoff") + (1 - F.col("cutoff")) * F.col("raised")).alias("cutoff")
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = 0.03, error: float = 0.05
) -> DataFrame:
    """One row per document: ``doc_id``, the counts of ``text_figures``,
    ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` is true for fewer than 50 words and for more than half of them
    in repeated runs.  ``labels`` marks good documents with ``quality`` 1.  A null
    stratum is a stratum of its own, like an empty one.  Without labels only the
    base conditions reject.
    """
    named = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    figures = durable(text_figures(named, "doc_id", "stratum"))
    marks = labels.filter("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = controlled_cutoffs(figures.join(marks, "doc_id"), false_rejections, error)
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    failed = F.array_compact(
        F.array(*(F.when(F.expr(value) > F.col("limits")[name], F.lit(name)) for name, value in RULES.items()))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        figures.join(F.broadcast(limits), "stratum", "left")
        .withColumns({"base_failed": base_failed, "failed_rules": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(
            *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            *("base_failed", "kept", "failed_rules"),
        )
    )
