"""Revenue per shop and day, kept current from the order table read as a stream.

A streaming aggregate over completed orders keyed by (shop_id, day). There is no
watermark: an order that arrives late still lands in its own day, so the state holds one
row per (shop, day) ever seen, which grows with the calendar, not with the orders. Each
micro-batch writes the groups it changed into its own folder; the current table is the
latest batch's value per key. Rewriting a batch folder is idempotent, so a batch replayed
after a restart leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.values import completed, money_sum, revenue_amount
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.streaming.sources import stream_table


def revenue_updates(orders: DataFrame, basis: str = "reported") -> DataFrame:
    """Streaming (or batch) aggregate: orders and revenue per (shop_id, day)."""
    return (orders.filter(completed())
            .groupBy("shop_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum(revenue_amount(basis)).alias("revenue")))


def start_revenue_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from a shop_order folder (or file) into ``output``."""
    orders = stream_table(spark, source, TABLE_SCHEMAS["shop_order"], max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}"))

    writer = (revenue_updates(orders).writeStream.outputMode("update")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The revenue table as of the last completed batch."""
    updates = spark.read.parquet(output)
    latest = F.max_by(F.struct("orders", "revenue"), "batch_id")
    return (updates.groupBy("shop_id", "day").agg(latest.alias("_v"))
            .select("shop_id", "day", F.col("_v.orders").cast("long").alias("orders"),
                    F.col("_v.revenue").cast("decimal(28,2)").alias("revenue")))


DAILY_REVENUE_PER_SHOP_SQL = """
SELECT shop_id, created_at::DATE AS day, count(*)::BIGINT AS orders,
       sum(total_price + tax)::DECIMAL(28,2) AS revenue
FROM shop_order WHERE status = 'thành công' GROUP BY 1, 2
"""
