"""Table checks: repeated keys, values that break the declared types, and the
product-name repair.  Each is one aggregation or filter over the whole table;
failing rows are filtered before any de-duplication, so only the (rare) bad
rows are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens import schemas
from pipelens.functions.text import recode, too_long
from pipelens.plans.loading import feed_problems


def deal_feed_key_violations(feed: DataFrame) -> DataFrame:
    """Deal ids on two or more feed rows (or NULL), with rows, distinct rows and exports."""
    cols = feed.columns
    # Dealt out by id once, rows need no other shuffle.
    distinct_rows = feed.repartition("opportunity_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_id = distinct_rows.groupBy("opportunity_id").agg(
        F.sum("__copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("extract_ts").alias("exports"),
    )
    return per_id.filter((F.col("row_count") >= 2) | F.col("opportunity_id").isNull()).select(
        "opportunity_id", "row_count", "distinct_rows", "exports"
    )


def dimension_key_violations(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Key values repeated (or NULL) in accounts, products or sales_teams."""
    parts = []
    for table, df in dimensions.items():
        key = schemas.KEYS[table]
        cols = [f.name for f in schemas.DIMENSION_SCHEMAS[table].fields]
        distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = distinct_rows.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("__copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.filter((F.col("row_count") >= 2) | F.col("key_value").isNull()).select(
                F.lit(table).alias("table_name"), "key_value", "row_count", "distinct_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def deal_feed_type_violations(feed: DataFrame) -> DataFrame:
    """One row per feed row and failing column, with the raw value and reason.

    An exact repeat of a row is reported once.
    """
    bad = feed.withColumn("__p", feed_problems(feed)).filter(F.size("__p") > 0)
    exploded = bad.select("*", F.explode("__p").alias("__one"))
    raw_value = F.coalesce(
        *[
            F.when(F.col("__one.column_name") == F.lit(c), F.col(c))
            for c in list(schemas.TEXT_LIMITS["deals"]) + list(schemas.FEED_DATE_COLUMNS) + [schemas.FEED_AMOUNT_COLUMN]
        ]
    )
    return exploded.select(
        "opportunity_id",
        "extract_ts",
        F.col("__one.column_name").alias("column_name"),
        raw_value.alias("raw_value"),
        F.col("__one.reason").alias("reason"),
    ).distinct()


def dimension_type_violations(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Dimension fields longer than declared, one row per distinct table row and column."""
    parts = []
    for table, df in dimensions.items():
        key = schemas.KEYS[table]
        limits = schemas.TEXT_LIMITS[table]
        cols = [f.name for f in schemas.DIMENSION_SCHEMAS[table].fields]
        any_long = reduce(lambda a, b: a | b, [too_long(F.col(c), n) for c, n in limits.items()])
        rows = df.select(*cols).filter(any_long).distinct()
        items = F.array(
            *[
                F.when(too_long(F.col(c), n), F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
                for c, n in limits.items()
            ]
        )
        parts.append(
            rows.select(F.col(key).alias("key_value"), F.explode(F.array_compact(items)).alias("__v")).select(
                F.lit(table).alias("table_name"),
                "key_value",
                F.col("__v.column_name").alias("column_name"),
                F.col("__v.length").cast("int").alias("length"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def recode_product_names(feed: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Each raw product value of the feed, what the repair turns it into, and its rows."""
    mapping = schemas.PRODUCT_REPAIRS if mapping is None else mapping
    per = feed.groupBy(F.col("product").alias("raw_product")).agg(F.count(F.lit(1)).alias("Rows"))
    return per.select("raw_product", recode(F.col("raw_product"), mapping).alias("repaired_product"), "Rows")
