"""Spark session defaults and the shared checkpoint location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join splitting,
# broadcast conversion from measured sizes), no web UI, and one time zone for all clocks.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tillbook", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_location(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint dir. A session on one
    machine may leave both unset and gets a ``_checkpoints`` folder in its warehouse; on a
    cluster that could be a different disk for every executor, so the setting is required.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        location = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return location.rstrip("/")


def materialize(df: DataFrame, session: SparkSession | None = None, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from that copy.

    Used where several outputs derive from one expensive decision (admission, parsed
    requests): the decision is computed once, survives lost executors, later plans start
    from a one-step lineage, and the planner sees real file sizes when it picks joins.
    (An RDD checkpoint would compute the plan twice and hide the size.) ``session`` reads the
    copy, by default the session of ``df``. Rows with equal values of the column
    ``partition_by`` lie in one folder, so that a filter on it reads only theirs.
    """
    spark = session or df.sparkSession
    path = f"{checkpoint_location(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*([partition_by] if partition_by else [])).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
