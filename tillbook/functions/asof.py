"""As-of joins that spread busy keys over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, changes: DataFrame, key: str, time: str, changed: str,
                  order: Sequence[str], values: Sequence[str], span: str = "HOUR") -> DataFrame:
    """Add to each row the ``values`` of its key's last change at or before its ``time``.

    ``changes`` has ``key``, ``changed`` (the time), more columns to ``order`` equal times by,
    and ``values``. Without an earlier change the values are NULL, as for a NULL key or time.
    ``rows`` must not have columns named like the values.

    Rows and changes meet per (key, span of time), sorted within it. What was in force when a
    span began comes from a table with one row per key and span that has any, so a key that a
    third of all rows share is split by time.
    """
    changes = changes.filter(F.col(key).isNotNull() & F.col(changed).isNotNull())
    found = F.struct(*values)
    rank = F.struct(changed, *order)
    spans = changes.groupBy(key, F.date_trunc(span, changed).alias("_span")).agg(F.max_by(found, rank).alias("_last"))
    asked = rows.select(key, F.date_trunc(span, time).alias("_span")).distinct()
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    at_start = (asked.join(spans, [key, "_span"], "full")
                .select(key, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_found"))
                .filter(F.col("_found").isNotNull()))

    before = changes.select(F.col(key).alias("_key"), F.date_trunc(span, changed).alias("_span"), F.col(changed).alias("_at"),
                            F.lit(0).alias("_kind"), F.struct(*order).alias("_ties"), found.alias("_found"))
    asking = rows.select(F.col(key).alias("_key"), F.date_trunc(span, time).alias("_span"), F.col(time).alias("_at"),
                         F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    upto = (Window.partitionBy("_key", "_span").orderBy("_at", "_kind", "_ties")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (before.unionByName(asking, allowMissingColumns=True)
              .withColumn("_found", F.last("_found", ignorenulls=True).over(upto)).filter(F.col("_kind") == 1))
    carried = at_start.select(F.col(key).alias("_key"), "_span", F.col("_found").alias("_carried"))
    return (within.join(carried, ["_key", "_span"], "left")
            .withColumn("_found", F.coalesce("_found", "_carried")).select("_row.*", "_found.*"))
