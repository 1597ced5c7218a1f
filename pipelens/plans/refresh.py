"""Jobs that write: the four loads, the full refresh, the enriched deals
table and the report run.

Every load validates the whole input first, writes kept and rejected rows in
one pass (split by status into the table and its quarantine), then swaps the
catalog tables to the new snapshot.  A load that fails leaves its tables as
they were; a rerun on the same input gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from pipelens import schemas
from pipelens.plans import loading, reports, tables
from pipelens.plans.enrich import enrich_deals
from pipelens.sources import exports, warehouse
from pipelens.sources.csv_exports import load_csv_exports

DEFAULT_NAMESPACE = "sales"
LOADED_TABLES = ("accounts", "products", "sales_teams", "deals")

DEAL_QUARANTINE = StructType(
    [
        StructField("opportunity_id", StringType()),
        StructField("sales_agent", StringType()),
        StructField("product", StringType()),
        StructField("account", StringType()),
        StructField("deal_stage", StringType()),
        StructField("raw_engage_date", StringType()),
        StructField("raw_close_date", StringType()),
        StructField("raw_close_value", StringType()),
        StructField("extract_ts", TimestampType()),
        StructField("malformed", StringType()),
        StructField("record", StringType()),
        StructField("copies", LongType()),
        StructField("reasons", ArrayType(StringType())),
    ]
)


def dimension_quarantine_schema(table: str) -> StructType:
    base = schemas.DIMENSION_SCHEMAS[table]
    return StructType(
        [
            *base.fields,
            StructField("malformed", StringType()),
            StructField("record", StringType()),
            StructField("copies", LongType()),
            StructField("reasons", ArrayType(StringType())),
        ]
    )


def publish_dimension(spark: SparkSession, checked: DataFrame, table: str, namespace: str, root: str) -> DataFrame:
    """Publish one checked dimension and its quarantine; returns the kept table."""
    both = checked.withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("kept")).otherwise(F.lit("rejected"))
    )
    out = warehouse.publish_split(
        spark,
        both,
        "status",
        {
            "kept": (table, schemas.DIMENSION_SCHEMAS[table]),
            "rejected": (f"{table}_quarantine", dimension_quarantine_schema(table)),
        },
        namespace,
        root,
        f"_load_{table}",
    )
    return out["kept"]


def publish_deals(spark: SparkSession, validated: DataFrame, namespace: str, root: str) -> DataFrame:
    """Publish rows of ``loading.validated_for_write`` as deals and deals_quarantine."""
    out = warehouse.publish_split(
        spark,
        validated,
        "status",
        {"kept": ("deals", schemas.DEALS), "rejected": ("deals_quarantine", DEAL_QUARANTINE)},
        namespace,
        root,
        "_load_deals",
    )
    return out["kept"]


def default_root(spark: SparkSession) -> str:
    """The folder of published tables in the session's warehouse, the same for every application."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/pipelens"


def load_accounts(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    checked = loading.checked_dimension(exports.read_accounts(spark, folder), "accounts")
    return publish_dimension(spark, checked, "accounts", namespace, root or default_root(spark))


def load_products(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    checked = loading.checked_dimension(exports.read_products(spark, folder), "products")
    return publish_dimension(spark, checked, "products", namespace, root or default_root(spark))


def load_sales_teams(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    checked = loading.checked_dimension(exports.read_sales_teams(spark, folder), "sales_teams")
    return publish_dimension(spark, checked, "sales_teams", namespace, root or default_root(spark))


def load_deals(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    feed = exports.read_deal_feed(spark, folder)
    return publish_deals(spark, loading.current_for_write(feed), namespace, root or default_root(spark))


def load_summary(spark: SparkSession, namespace: str, loaded: Sequence[str] = LOADED_TABLES) -> DataFrame:
    """Loaded and rejected rows of each table."""
    parts = []
    for table in loaded:
        kept = warehouse.scan_table(spark, namespace, table).agg(F.count(F.lit(1)).alias("loaded_rows"))
        copies = F.lit(1) if table == "deals" else F.col("copies")
        rejected = warehouse.scan_table(spark, namespace, f"{table}_quarantine").agg(
            F.coalesce(F.sum(copies), F.lit(0)).cast("long")
        )
        parts.append(kept.select(F.lit(table).alias("table_name"), "loaded_rows", rejected.scalar().alias("rejected_rows")))
    return reduce(DataFrame.unionByName, parts)


def malformed_records(spark: SparkSession, namespace: str, loaded: Sequence[str] = LOADED_TABLES) -> DataFrame:
    """Damaged CSV records that the last load set aside, counted by table, first field and reason."""
    parts = []
    for table in loaded:
        rows = warehouse.scan_table(spark, namespace, f"{table}_quarantine").filter(F.col("malformed").isNotNull())
        key = F.col(schemas.KEYS[table]).alias("record_key")
        parts.append(rows.select(F.lit(table).alias("table_name"), key, F.col("malformed").alias("reason"), "copies"))
    found = reduce(DataFrame.unionByName, parts)
    return found.groupBy("table_name", "record_key", "reason").agg(F.sum("copies").alias("Records"))


def full_refresh(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    """Define the tables, run the four loads, and report kept and rejected rows per table."""
    root = root or default_root(spark)
    warehouse.define_tables(spark, namespace, root)
    load_accounts(spark, folder, namespace, root)
    load_products(spark, folder, namespace, root)
    load_sales_teams(spark, folder, namespace, root)
    load_deals(spark, folder, namespace, root)
    return load_summary(spark, namespace)


def load_tables_from_csv(
    spark: SparkSession,
    folder: str,
    namespace: str = DEFAULT_NAMESPACE,
    root: str | None = None,
    loaded: Sequence[str] = LOADED_TABLES,
) -> DataFrame:
    """Load the CSV exports of a folder into their tables, and report records read, kept
    and rejected per table.

    All exports are read to the end before the first table changes.  Damaged records go
    to the quarantine tables with their text and reason; the others load.
    """
    root = root or default_root(spark)
    files = {table: "sales_pipeline" if table == "deals" else table for table in loaded}
    found = load_csv_exports(spark, folder, multiline=True, names=tuple(files.values()))
    # Counting alone would not parse the fields.
    counts = [(table, found[name].agg(F.count(F.struct("*"))).first()[0]) for table, name in files.items()]
    warehouse.define_tables(spark, namespace, root)
    for table, name in files.items():
        if table == "deals":
            checked = loading.checked_single_rows(found[name])
            publish_deals(spark, loading.validated_for_write(checked), namespace, root)
        else:
            publish_dimension(spark, loading.checked_csv_dimension(found[name], table), table, namespace, root)
    read = spark.createDataFrame(counts, "table_name string, csv_rows long")
    return read.join(load_summary(spark, namespace, loaded), "table_name")


def publish_enriched_deals(spark: SparkSession, sales: tables.SalesTables, namespace: str, root: str) -> DataFrame:
    wide = enrich_deals(sales.deals, sales.accounts, sales.products, sales.teams)
    return warehouse.publish(spark, wide, namespace, "deals_enriched", root)


def report_frames(sales: tables.SalesTables) -> dict[str, DataFrame]:
    """The sixteen reports over one set of tables."""
    d, a, p, t = sales.deals, sales.accounts, sales.products, sales.teams
    return {
        "sector_performance": reports.sector_performance(d, a),
        "top_accounts": reports.top_accounts(d, a),
        "account_monthly_change": reports.account_monthly_change(d),
        "open_deal_value": reports.open_deal_value(d, p),
        "stage_distribution": reports.stage_distribution(d, p),
        "win_loss_rate": reports.win_loss_rate(d),
        "monthly_revenue_change": reports.monthly_revenue_change(d),
        "deal_duration_histogram": reports.deal_duration_histogram(d),
        "recent_lost_value": reports.recent_lost_value(d, p),
        "manager_average_rank": reports.manager_average_rank(d, t),
        "manager_scorecard": reports.manager_scorecard(d, t),
        "agent_rank_in_team": reports.agent_rank_in_team(d, t),
        "product_monthly_revenue": reports.product_monthly_revenue(d),
        "product_win_rate": reports.product_win_rate(d),
        "product_monthly_deal_size": reports.product_monthly_deal_size(d),
        "product_low_win_rate": reports.product_low_win_rate(d),
    }


def run_all_reports(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    """Run the sixteen reports over the loaded tables and publish each as ``report_<name>``."""
    root = root or default_root(spark)
    sales = tables.from_namespace(spark, namespace)
    counts = []
    for name, df in report_frames(sales).items():
        written = warehouse.publish(spark, df, namespace, f"report_{name}", root)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")
