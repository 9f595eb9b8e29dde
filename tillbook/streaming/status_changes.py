"""Daily revenue kept right while orders change status, from the request log read as a stream.

The completed orders are added up once, with the first batch. After that a batch only looks at
the orders that its requests name: an order that becomes completed adds to its day, one that
no longer is takes away. Per order the accepted request that was received last counts, also if
an earlier one arrives after it, so each batch stores which request it applied. A batch that is
repeated after a stop writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.values import COMPLETED, completed, money_sum, revenue_amount
from tillbook.operators.changes import last_wins
from tillbook.operators.movements import checked_status_changes
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.session import materialize
from tillbook.sources.requests import RequestLog, duckdb_kind_sql
from tillbook.sources.tables import Tables
from tillbook.streaming.sources import stream_table

_APPLIED = "order_id long, status string, received_at timestamp_ntz, request_id long, batch_id long"
_DAYS = "day date, orders long, revenue decimal(28,2), batch_id long"


def start_status_stream(t: Tables, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply the status changes of a request log folder (or file) to the revenue in ``output``."""
    spark, output = t.spark, output.rstrip("/")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            _revenue_per_day(t.shop_order.filter(completed()).withColumn("sign", F.lit(1))).write.mode("overwrite").parquet(f"{output}/stored")
        accepted = checked_status_changes(t, RequestLog(batch)).filter(F.col("reason").isNull())
        latest = last_wins(accepted.withColumn("order_key", F.col("order_id")), ["order_key"],
                           ["order_id", "status", "received_at", "request_id"]).drop("order_key")
        if batch_id:
            applied = spark.read.schema(_APPLIED).parquet(f"{output}/applied").filter(F.col("batch_id") < batch_id)
            known = last_wins(applied.join(latest, "order_id", "left_semi"), ["order_id"], ["status", "received_at", "request_id"])
        else:
            known = spark.createDataFrame([], _APPLIED)
        known = known.select("order_id", F.col("status").alias("known_status"),
                             F.struct("received_at", "request_id").alias("known_request"))
        newer = F.col("known_request").isNull() | (F.struct("received_at", "request_id") > F.col("known_request"))
        changes = materialize(latest.join(known, "order_id", "left").filter(newer))
        before = F.coalesce("known_status", t.shop_order["status"]).eqNullSafe(COMPLETED)
        after = changes["status"] == COMPLETED
        orders = changes.join(t.shop_order, changes["order_id"] == t.shop_order["id"]).select(
            "created_at", "total_price", "tax", (after.cast("int") - before.cast("int")).alias("sign")).filter("sign != 0")
        _revenue_per_day(orders).write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")
        (changes.select("order_id", "status", "received_at", "request_id")
         .write.mode("overwrite").parquet(f"{output}/applied/batch_id={batch_id}"))

    requests = stream_table(spark, source, TABLE_SCHEMAS["api_request"], max_files_per_trigger)
    return (requests.filter(F.col("kind") == "order_status").writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _revenue_per_day(orders: DataFrame) -> DataFrame:
    """Orders and revenue per day; ``sign`` is -1 for an order that no longer counts."""
    sign = F.col("sign")
    return orders.groupBy(F.to_date("created_at").alias("day")).agg(
        F.sum(sign).cast("long").alias("orders"), money_sum(sign * revenue_amount("reported")).alias("revenue"))


def revenue_after_changes(spark: SparkSession, output: str) -> DataFrame:
    """Orders, revenue and its change per day that had a completed order before or after the changes."""
    stored = spark.read.parquet(f"{output.rstrip('/')}/stored").withColumn("first", F.lit(True))
    changes = spark.read.schema(_DAYS).parquet(f"{output.rstrip('/')}/changes").drop("batch_id").withColumn("first", F.lit(False))
    change = F.coalesce(F.sum(F.when(~F.col("first"), F.col("revenue"))), F.lit(0)).cast("decimal(28,2)")
    return (stored.unionByName(changes).groupBy("day")
            .agg(F.sum("orders").alias("orders"), money_sum(F.col("revenue")).alias("revenue"), change.alias("change"),
                 F.max("first").alias("had_orders"))
            .filter((F.col("orders") > 0) | F.col("had_orders")).drop("had_orders"))


REVENUE_AFTER_CHANGES_SQL = """
WITH w AS (SELECT r.order_id, r.status FROM (""" + duckdb_kind_sql("order_status") + """) r
           JOIN shop_order o ON o.id = r.order_id JOIN app_user u ON u.id = r.user_id
           WHERE r.status IN ('thành công', 'đang xử lý', 'chờ lấy hàng')
             AND (u.role <> 'staff' OR o.shop_id IS NOT DISTINCT FROM u.shop_id)
           QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY r.received_at DESC, r.request_id DESC) = 1),
o AS (SELECT o.created_at::DATE AS day, o.total_price + o.tax AS amount,
             coalesce(o.status = 'thành công', FALSE) AS before,
             coalesce(coalesce(w.status, o.status) = 'thành công', FALSE) AS after
      FROM shop_order o LEFT JOIN w ON w.order_id = o.id)
SELECT day, count(*) FILTER (after) AS orders, coalesce(sum(amount) FILTER (after), 0)::DECIMAL(28,2) AS revenue,
       (coalesce(sum(amount) FILTER (after), 0) - coalesce(sum(amount) FILTER (before), 0))::DECIMAL(28,2) AS change
FROM o WHERE before OR after GROUP BY day
"""
