"""Dense, repeatable numbering without a single-task window.

``row_number()`` over an unpartitioned window runs on one task. Instead, rows are numbered
inside coarse ordered buckets (for example the hour of ``received_at``) and each bucket gets
the count of all earlier buckets as an offset. The per-bucket counts table is small (one row
per bucket), so it is cheap to aggregate and to join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_rank(df: DataFrame, order_cols: Sequence[Column | str], bucket: Column,
                 partition_cols: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1..n within ``partition_cols`` following ``order_cols``.

    ``bucket`` must never decrease along ``order_cols`` (it is a coarsening of the order,
    e.g. ``date_trunc('hour', received_at)`` for order (received_at, request_id)). Within a
    bucket the order must be total, or ranks are not repeatable.
    """
    parts = list(partition_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    b = b.join(offsets, on=[*parts, "_bucket"], how="inner")
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    return (b.withColumn(rank_col, (F.row_number().over(within) + F.col("_offset")).cast("long"))
            .drop("_bucket", "_offset"))


def hour_bucket(ts: str = "received_at") -> Column:
    return F.date_trunc("hour", F.col(ts))
