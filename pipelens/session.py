"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: adaptive execution re-plans joins and shuffle
# sizes at run time, and splits skewed join partitions (one account can hold a
# tenth of all deals).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName("pipelens")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.sql.session.timeZone"] = "UTC"
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session on one machine that names none gets a folder under /tmp.  On a
    cluster that is an error, as executors do not share such a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"/tmp/pipelens-checkpoints-{uuid.uuid4().hex[:8]}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def durable(df: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder: read several times from
    there, they are computed once, and a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for a job's own outputs."""
    return "/".join([checkpoint_root(spark), "pipelens", *parts])


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never reused by another run."""
    return work_folder(spark, name, uuid.uuid4().hex)
