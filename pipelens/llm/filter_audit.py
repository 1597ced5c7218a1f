"""What each of several filters removes, for every order in which they can be applied.

An order of filters is a path through the sets of filters already applied, from none to
all.  What a step removes depends only on its edge: the set before it and the filter.
Counting the paths that reach and leave each set therefore gives every filter's total
over all orders (its Shapley value times their number), and the steps of one order are
read from the same edges.

Documents are reduced to which filters they fail, so only these counts meet the edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipelens.llm.texts import split_words


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that judge a text alone, by letter: too few words, too many repeated words,
    too many capitals, and symbols of markup or code."""
    words = split_words(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": F.regexp_like(text, F.lit("[#$%&*|]")),
    }


def paths(filters: int) -> tuple[list[int], list[int]]:
    """For every set of filters (as bits), the orders that reach it and the orders that lead on from it."""
    full = 2**filters - 1
    reach, leave = [0] * (full + 1), [0] * (full + 1)
    reach[0] = leave[full] = 1
    for before in range(full + 1):
        for k in range(filters):
            if not before >> k & 1:
                reach[before | 1 << k] += reach[before]
    for before in range(full, -1, -1):
        for k in range(filters):
            if not before >> k & 1:
                leave[before] += leave[before | 1 << k]
    return reach, leave


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents of each source by the set of filters that they fail.

    ``failed`` holds the filters as bits, A in the lowest.  All copies of a text but
    those with the smallest id also fail as duplicates, the last filter.  Copies are
    counted before they meet, so a text that a third of the documents share is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text).values()
    judged = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures)), F.lit(0)).alias("failed"),
        F.sha2(text, 256).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    kind = ["digest", "part", "failed", "quality", "toxic"]
    per_id = judged.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    copies = per_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    first_of_all = F.min(F.struct("first.doc_id")).over(Window.partitionBy("digest"))["doc_id"]
    originals = F.when(F.col("first.doc_id").eqNullSafe(first_of_all), F.col("first.n")).otherwise(0)
    split = copies.withColumn("originals", originals).withColumn(
        "kinds",
        F.array(
            F.struct(F.col("failed"), F.col("originals").alias("n")),
            F.struct((F.col("failed") + (1 << len(failures))).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
        ),
    )
    rows = split.select("part", "quality", "toxic", F.explode("kinds").alias("k")).select("part", "quality", "toxic", "k.*")
    return rows.groupBy("part", "failed").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("quality") == 1, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
    )


def edge_removals(counts: DataFrame, filters: int) -> DataFrame:
    """For each part, every set ``before`` and filter ``k`` outside it: what applying it next removes.

    ``alive`` documents are left before the step.  Edges that remove nothing are there too.
    """
    bit = F.get(F.lit([1 << k for k in range(filters)]), F.col("k"))
    edges = (
        counts.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2**filters - 1))))
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(filters - 1))))
        .filter(F.col("before").bitwiseAND(bit) == 0)
    )
    alive = F.col("failed").bitwiseAND(F.col("before")) == 0
    removed = alive & (F.col("failed").bitwiseAND(bit) != 0)

    def total(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return edges.groupBy("part", "before", "k").agg(
        total(alive, "n").alias("alive"),
        total(removed, "n").alias("removed"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
    )


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``.

    ``kept`` and ``removed`` documents of the step; ``redundant`` ones that fail its
    filter but were removed before; ``unique_fails`` that fail no other; ``good_lost``
    and ``toxic_lost`` among the removed; ``shapley``, what the filter removes over all
    orders together.
    """
    filters = len(letters)
    reach, leave = paths(filters)
    everything = 2**filters - 1
    bits = [1 << k for k in range(filters)]
    after = F.col("before") + F.get(F.lit(bits), F.col("k"))
    of_filter = Window.partitionBy("part", "k")
    orders_through = F.get(F.lit(reach), F.col("before")) * F.get(F.lit(leave), after)
    edges = (
        edge_removals(counts, filters)
        .withColumn("fails", F.max(F.when(F.col("before") == 0, F.col("removed"))).over(of_filter))
        .withColumn("unique_fails", F.max(F.when(after == everything, F.col("removed"))).over(of_filter))
        .withColumn("shapley", F.sum(orders_through * F.col("removed")).over(of_filter))
    )
    steps = [
        ("".join(letters[k] for k in order), step + 1, sum(bits[k] for k in order[:step]), order[step])
        for order in permutations(range(filters))
        for step in range(filters)
    ]
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, k int")
    # As many rows as there are orders times steps, whatever the data.
    return edges.join(F.broadcast(steps), ["before", "k"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("alive") - F.col("removed")).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of all filters over ``docs``, with ``labels`` for what is good or toxic.

    A null text counts as empty, a null source as the part ''.  A null id sorts before
    all others; rows that repeat an id with the same text are originals or duplicates
    together.  Of several labels for one id the highest counts.
    """
    return audit_orders(failure_counts(docs, labels), "ABCDE")
