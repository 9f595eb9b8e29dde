"""Warehouse checkouts from the request log read as a stream, exactly once.

* Redeliveries: ``dropDuplicates(["request_id"])`` keeps every seen request id in the
  checkpointed state store, so a copy arriving in a later micro-batch, or after a restart,
  is dropped.
* Order: within a micro-batch requests run in (received_at, request_id) order through the
  batch operator; micro-batches run in arrival order, which is received order for a log
  appended as requests arrive.
* Output: every micro-batch publishes one version (new lots, appended orders, lines,
  results and rejects) with its batch id. A batch whose id is already published (the
  stream died after publishing but before committing its offsets) is skipped, and a batch
  that died before publishing is simply redone, so nothing is lost or applied twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import checkout
from tillbook.schemas import STORED_TABLES, TABLE_SCHEMAS
from tillbook.session import materialize
from tillbook.sources import publish
from tillbook.sources.requests import RequestLog
from tillbook.sources.tables import Tables
from tillbook.streaming.sources import stream_table

RESULT = "checkout_result"
REJECTS = "checkout_rejects"


def _current(spark: SparkSession, state_root: str, location: str) -> Tables:
    if publish.published_versions(spark, state_root):
        return publish.read_published(spark, state_root)
    return Tables.read(spark, location)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str,
                location: str, as_of: datetime) -> None:
    """Run one micro-batch of checkout requests and publish its version.

    A stream plans its micro-batches without adaptive execution. So the requests are stored
    first, and the checkout runs in ``spark``, where joins and tasks follow the measured sizes.
    """
    done = publish.committed_batch(spark, state_root)
    if done is not None and done >= batch_id:
        return
    tables = _current(spark, state_root, location)
    cs = checkout.checkout_warehouse(tables, RequestLog(materialize(batch, spark), collapsed=True), as_of)
    result = cs.result.select("request_id", "accepted", "reason", "order_id", "lines_kept")
    appended = {**cs.appended, RESULT: result, REJECTS: cs.rejects}
    if publish.published_versions(spark, state_root):
        publish.write_tables(spark, state_root, {"stock_lot": cs.changed["stock_lot"]},
                             appended=appended, batch_id=batch_id)
    else:
        base = {n: [f"{location.rstrip('/')}/{n}.parquet"] for n in STORED_TABLES
                if n != "stock_lot"}
        publish.write_tables(spark, state_root, {"stock_lot": cs.changed["stock_lot"]},
                             base=base, appended=appended, batch_id=batch_id)


def start_checkout_stream(spark: SparkSession, requests_source: str, location: str,
                          state_root: str, checkpoint: str, as_of: datetime,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the checkout stream; tables start from ``location``, state under ``state_root``."""
    log = stream_table(spark, requests_source, TABLE_SCHEMAS["api_request"],
                       max_files_per_trigger)
    checkouts = log.filter(F.col("kind") == F.lit("checkout")).dropDuplicates(["request_id"])

    def run(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, state_root, location, as_of)

    writer = (checkouts.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_results(spark: SparkSession, state_root: str) -> DataFrame:
    """All checkout results published so far."""
    if not publish.published_versions(spark, state_root):
        return spark.createDataFrame([], "request_id long, accepted boolean, reason string, "
                                         "order_id long, lines_kept int")
    return publish.read_published(spark, state_root)[RESULT]
