"""The four cleaned tables every report reads.

``from_exports`` derives them from the raw exports inside the same plan (the
load rules of ``pipelens.plans.loading``, nothing written); ``from_namespace``
reads the tables a load job published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pipelens.plans import loading
from pipelens.sources import exports, warehouse


@dataclass(frozen=True)
class SalesTables:
    deals: DataFrame
    accounts: DataFrame
    products: DataFrame
    teams: DataFrame


def from_exports(spark: SparkSession, folder: str) -> SalesTables:
    return SalesTables(
        deals=loading.deals_from_feed(exports.read_deal_feed(spark, folder)),
        accounts=loading.accounts_from_export(exports.read_accounts(spark, folder)),
        products=loading.products_from_export(exports.read_products(spark, folder)),
        teams=loading.teams_from_export(exports.read_sales_teams(spark, folder)),
    )


def from_namespace(spark: SparkSession, namespace: str) -> SalesTables:
    return SalesTables(
        deals=warehouse.scan_table(spark, namespace, "deals"),
        accounts=warehouse.scan_table(spark, namespace, "accounts"),
        products=warehouse.scan_table(spark, namespace, "products"),
        teams=warehouse.scan_table(spark, namespace, "sales_teams"),
    )


def deals_only(spark: SparkSession, folder: str) -> DataFrame:
    return loading.deals_from_feed(exports.read_deal_feed(spark, folder))
