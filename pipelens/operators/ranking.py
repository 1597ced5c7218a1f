"""Ranks with SQL ``rank()`` semantics: 1 + the rows of the same group with a
strictly better value; ties share a rank and leave a gap; NULL ranks last.

``rank_small`` is a plain window, for groups known to be small (sectors,
products, months, bands).  ``rank_distributed`` gives the same numbers without
sending a whole group to one task, for entities that grow with the data
(accounts, agents, managers):

1. collapse rows to distinct (group, value) pairs with their multiplicity, so
   a value shared by many rows is one row;
2. cut the value axis into ranges at approximate quantiles (a fixed number of
   bounds, so the broadcast is bounded);
3. count rows per (group, range) and add up the counts of better ranges;
4. rank within each (group, range) by a running count, and add the offset.

Ties stay within one range, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipelens.operators.joins import null_safe_join

DEFAULT_RANGES = 200


def _order(c: Column, descending: bool) -> Column:
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def rank_small(df: DataFrame, value: str, by: Sequence[str] = (), descending: bool = True, name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*by).orderBy(_order(F.col(value), descending))
    return df.withColumn(name, F.rank().over(w).cast("long"))


def rank_distributed(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    descending: bool = True,
    name: str = "rank",
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    keys = list(by)
    v = F.col(value)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))

    probs = [i / ranges for i in range(1, ranges)]
    # ``bounds`` is one array of ``ranges - 1`` values whatever the input size,
    # computed once as a scalar subquery.
    bounds = counts.filter(v.isNotNull()).agg(F.percentile_approx(value, probs, 10000)).scalar()
    if descending:
        better = F.filter("__bounds", lambda b: b > v)
    else:
        better = F.filter("__bounds", lambda b: b < v)
    bucket = F.when(v.isNull(), F.lit(ranges)).otherwise(F.coalesce(F.size(better), F.lit(0)))
    bucketed = counts.withColumn("__bounds", bounds).withColumn("__b", bucket).drop("__bounds")

    sizes = bucketed.groupBy(*keys, "__b").agg(F.sum("__n").alias("__bn"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__bn").over(before), F.lit(0))).drop("__bn")

    within = (
        Window.partitionBy(*keys, "__b")
        .orderBy(_order(v, descending))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = bucketed.withColumn("__pre", F.coalesce(F.sum("__n").over(within), F.lit(0)))
    ranked = null_safe_join(ranked, offsets, [*keys, "__b"])
    ranked = ranked.select(*keys, value, (F.lit(1) + F.col("__off") + F.col("__pre")).cast("long").alias(name))
    return null_safe_join(df, ranked, [*keys, value])
