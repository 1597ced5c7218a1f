"""Loaded tables in a catalog namespace, replaced by snapshot.

A table is replaced by writing a complete new snapshot folder and then
pointing the catalog table at it (``ALTER TABLE ... SET LOCATION``).  The
swap is one metadata change: readers see the old table or the new one, and a
job that fails before the swap leaves the table as it was.  Old snapshots are
kept; nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pipelens import schemas

SALES_TABLES = {
    "accounts": schemas.ACCOUNTS,
    "products": schemas.PRODUCTS,
    "sales_teams": schemas.SALES_TEAMS,
    "deals": schemas.DEALS,
}

# How many files a task may write to at the same time.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    return f"{_quote(namespace)}.{_quote(table)}"


def snapshot_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/{run_id}"


def new_run_id() -> str:
    return uuid.uuid4().hex


def ensure_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the namespace, its own folder under ``root``, if it is missing."""
    location = f"{root.rstrip('/')}/_namespace/{namespace}".replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)} LOCATION '{location}'")


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def point_table(spark: SparkSession, namespace: str, table: str, path: str, schema: StructType) -> None:
    """Create the table at ``path`` or repoint it there.

    A table with other columns than before gets a new catalog entry.  The entries made
    here only point at snapshots, so dropping one deletes no file; any other table of
    that name is left alone, with an error.
    """
    name, plain = qualified(namespace, table), f"{namespace}.{table}"
    if table_exists(spark, namespace, table):
        if _columns(spark.table(plain).schema) == _columns(schema):
            escaped = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped}'")
            spark.catalog.refreshTable(plain)
            return
        if spark.catalog.getTable(plain).tableType != "EXTERNAL":
            raise ValueError(f"{plain} was not published by a load job")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(plain, path=path, source="parquet", schema=schema)


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def define_tables(spark: SparkSession, namespace: str, root: str) -> list[str]:
    """Create the namespace and the four typed tables, empty, if they are missing.

    Tables that exist keep their data; other tables in the namespace are left alone.
    """
    ensure_namespace(spark, namespace, root)
    created = []
    for table, schema in SALES_TABLES.items():
        if not table_exists(spark, namespace, table):
            path = snapshot_path(root, table, "empty")
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            point_table(spark, namespace, table, path, schema)
            created.append(table)
    return created


def publish(spark: SparkSession, df: DataFrame, namespace: str, table: str, root: str, run_id: str | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot of ``table`` and swap the table to it."""
    ensure_namespace(spark, namespace, root)
    path = snapshot_path(root, table, run_id or new_run_id())
    df.write.mode("errorifexists").parquet(path)
    point_table(spark, namespace, table, path, df.schema)
    return spark.table(f"{namespace}.{table}")


def publish_split(
    spark: SparkSession,
    df: DataFrame,
    split_column: str,
    targets: dict[str, tuple[str, StructType]],
    namespace: str,
    root: str,
    name: str,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Write ``df`` once, partitioned by ``split_column``, and point one table at each part.

    ``targets`` maps a value of the split column to (table name, table schema);
    the schema picks the columns that table shows.  A part with no rows still
    gets an empty table.
    """
    ensure_namespace(spark, namespace, root)
    base = snapshot_path(root, name, run_id or new_run_id())
    # With a file open for each part at once, the rows need no sort by part.
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(max(len(targets), int(before))))
    try:
        df.write.mode("errorifexists").partitionBy(split_column).parquet(base)
    finally:
        spark.conf.set(OPEN_FILES, before)
    out = {}
    for value, (table, schema) in targets.items():
        part = f"{base}/{split_column}={value}"
        spark.createDataFrame([], schema).write.mode("ignore").parquet(part)
        point_table(spark, namespace, table, part, schema)
        out[value] = spark.table(f"{namespace}.{table}")
    return out


def scan_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    return spark.table(f"{namespace}.{table}")
