"""Raw exports as delivered by the CRM, one parquet dataset per table.

Each reader selects the declared columns by name, so the scan reads only
those columns and later filters push down into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipelens import schemas

EXPORT_NAMES = ("accounts", "products", "sales_teams", "deal_feed")


def export_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw export, with its declared columns in declared order."""
    schema = {
        "accounts": schemas.ACCOUNTS,
        "products": schemas.PRODUCTS,
        "sales_teams": schemas.SALES_TEAMS,
        "deal_feed": schemas.DEAL_FEED,
    }[name]
    df = spark.read.parquet(export_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_deal_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "deal_feed")


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "accounts")


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "products")


def read_sales_teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "sales_teams")
