"""Spells of work per user, from the request log read as a stream.

A request belongs to the time it was sent. One that follows the user's previous one within
``gap`` continues the spell, and a late one may join two spells. Requests received more than
``lateness`` after they were sent are listed apart.

A batch adds its requests to the spells still open, so it reads neither earlier requests nor
finished spells. Joining spells gives the same result in any order, and readers join once more
what batches in an unusual order left apart. Request ids are stored per day sent; a batch looks
up only the days it has. A batch repeated after a stop writes the same folders again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import ts_lit
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.session import materialize
from tillbook.streaming.sources import stream_table

GAP = timedelta(hours=8)
LATENESS = timedelta(days=2)

_SPELLS = "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, requests long, batch_id long, open boolean"
_SEEN = "request_id long, batch_id long, sent_on date"
_LATE = "request_id long, user_id long, kind string, sent_at timestamp_ntz, received_at timestamp_ntz, batch_id long"


def joined_spells(spells: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Spells of one user that overlap or lie less than ``gap`` apart become one."""
    by_start = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = last_end.isNull() | (F.col("started_at") >= last_end + F.lit(gap))
    return (spells.withColumn("begins", begins.cast("int"))
            .withColumn("spell", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("user_id", "spell")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"))
            .drop("spell"))


def _short_spells(requests: DataFrame, gap: timedelta) -> DataFrame:
    """One spell per user and stretch of length ``gap``: its requests always belong together.

    This is a plain sum, so that a very busy user is added up before anything is moved.
    """
    stretch = F.window("sent_at", f"{gap // timedelta(microseconds=1)} microseconds")
    return (requests.groupBy("user_id", stretch)
            .agg(F.min("sent_at").alias("started_at"), F.max("sent_at").alias("ended_at"), F.count(F.lit(1)).alias("requests"))
            .drop("window"))


def start_session_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         gap: timedelta = GAP, lateness: timedelta = LATENESS,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the spells in ``output`` current from a request log folder (or file)."""
    output = output.rstrip("/")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select("request_id", "user_id", "kind", "sent_at", "received_at", F.to_date("sent_at").alias("sent_on"))
                .dropDuplicates(["request_id"]))
        if batch_id:
            days = [row["sent_on"] for row in batch.select(F.to_date("sent_at").alias("sent_on")).distinct().collect()]
            seen = spark.read.schema(_SEEN).parquet(f"{output}/seen")
            seen = seen.filter((F.col("batch_id") < batch_id) & F.col("sent_on").isin(days))
            rows = rows.join(seen.select("request_id"), "request_id", "left_anti")
        rows = materialize(rows)
        (rows.select("request_id", "sent_on").repartition("sent_on").write.partitionBy("sent_on")
         .mode("overwrite").parquet(f"{output}/seen/batch_id={batch_id}"))
        too_late = F.col("received_at") > F.col("sent_at") + F.lit(lateness)
        rows.filter(too_late).drop("sent_on").write.mode("overwrite").parquet(f"{output}/late/batch_id={batch_id}")

        spells = _short_spells(rows.filter(~too_late), gap)
        if batch_id:
            before = spark.read.schema(_SPELLS).parquet(f"{output}/spells")
            before = before.filter((F.col("batch_id") == batch_id - 1) & F.col("open"))
            spells = spells.unionByName(before.drop("batch_id", "open"))
        newest = rows.agg(F.max("received_at")).first()[0]
        still_open = F.lit(True) if newest is None else F.col("ended_at") > ts_lit(newest - lateness - gap)
        (joined_spells(spells, gap).withColumn("open", still_open)
         .write.partitionBy("open").mode("overwrite").parquet(f"{output}/spells/batch_id={batch_id}"))

    requests = stream_table(spark, source, TABLE_SCHEMAS["api_request"], max_files_per_trigger)
    return (requests.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def staff_sessions(spark: SparkSession, output: str, gap: timedelta = GAP) -> DataFrame:
    """All spells so far, those still open included."""
    spells = spark.read.schema(_SPELLS).parquet(f"{output.rstrip('/')}/spells")
    last = spells.agg(F.max("batch_id").alias("last"))
    current = spells.crossJoin(F.broadcast(last)).filter(~F.col("open") | (F.col("batch_id") == F.col("last")))
    return joined_spells(current, gap)


def late_requests(spark: SparkSession, output: str) -> DataFrame:
    """Requests that came too late to count in a spell."""
    return spark.read.schema(_LATE).parquet(f"{output.rstrip('/')}/late").drop("batch_id")


# Spells with a gap of 8 hours, without requests received over 2 days after they were sent.
STAFF_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, sent_at FROM api_request
           WHERE received_at <= sent_at + INTERVAL 2 DAY),
b AS (SELECT *, coalesce(sent_at >= lag(sent_at) OVER (PARTITION BY user_id ORDER BY sent_at, request_id)
                         + INTERVAL 8 HOUR, TRUE)::INT AS begins FROM r),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY sent_at, request_id) AS spell FROM b)
SELECT user_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS requests
FROM s GROUP BY user_id, spell
"""
