"""Joins on natural text keys, where NULL may be a group of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once.

    Spark plans ``<=>`` keys as ordinary hash/sort keys, so this stays a
    broadcast or sort-merge join.
    """
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def lookup(
    deals: DataFrame,
    dim: DataFrame,
    key: str,
    attrs: Sequence[str],
    dim_key: str | None = None,
    skip_blank: bool = False,
) -> DataFrame:
    """Many-to-one left join that keeps every row of ``deals``.

    ``dim`` must have unique keys (the load jobs guarantee it), so no row is
    repeated.  NULL keys never match; with ``skip_blank`` the key '' doesn't either,
    for reports in which it stands for no account.  The join strategy is left to
    Spark: the dimension is broadcast when its measured size is under the
    broadcast threshold, otherwise both sides are shuffled on the key and
    adaptive execution splits a skewed key such as one very large account.
    """
    right = dim.select(F.col(dim_key or key).alias("__lookup_key"), *attrs)
    if skip_blank:
        right = right.filter(F.col("__lookup_key") != F.lit(""))
    joined = deals.join(right, deals[key] == right["__lookup_key"], "left")
    return joined.drop("__lookup_key")
