"""Running totals and interval-overlap joins that split hot keys.

First-expiry-first-out allocation is an interval problem: in a stock key, lots laid end to
end in FEFO order cover [0, supply), lines laid end to end in arrival order cover
[0, demand), and a line takes from a lot exactly the overlap of their intervals. Both
building blocks here avoid giving one task a whole key:

* ``running_total`` numbers prefix sums per (key, coarse bucket) and adds the totals of
  earlier buckets, which come from a small per-bucket table; ``earlier_totals`` does the same
  for several values at once.
* ``overlap_join`` sorts the starts of all intervals. An overlap begins where one of its two
  intervals does, so each start is paired with the other side's interval open there: at most
  one row per interval, whatever their lengths. The sort deals rows out in ranges of equal
  size, so a busy key lies in several; what is open where a range begins is carried over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import materialize


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                  bucket: Column, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Add ``lo``/``hi``: the running total of ``value`` before and including each row.

    ``bucket`` must not decrease along ``order`` within a key. Rows whose keys are null in the
    same places have one running total.
    """
    b = df.withColumn("_bkt", bucket)
    totals = b.groupBy(*keys, "_bkt").agg(F.sum(value).alias("_bsum"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bkt").alias("_k_bkt"),
                            F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_key = F.col("_bkt").eqNullSafe(F.col("_k_bkt"))
    for k in keys:
        same_key &= b[k].eqNullSafe(F.col(f"_k_{k}"))
    out = (b.join(offsets, same_key)
           .withColumn(hi, (F.col("_off") + F.sum(value).over(within)).cast("long")))
    return out.withColumn(lo, (F.col(hi) - F.col(value)).cast("long")).drop(
        "_bkt", "_off", "_k_bkt", *[f"_k_{k}" for k in keys])


def earlier_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   values: dict[str, Column]) -> DataFrame:
    """Add one column per name in ``values``: its sum over the key's rows earlier in ``order``.

    Rows that are equal in ``order`` don't count for each other. ``bucket`` must not decrease
    along ``order`` within a key; keys must not be null.
    """
    parts = df.withColumn("_bkt", bucket).withColumns({f"_v_{name}": value for name, value in values.items()})
    sums = parts.groupBy(*keys, "_bkt").agg(*[F.sum(f"_v_{name}").alias(name) for name in values])
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_bkt", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_o_{name}") for name in values])
    upto = Window.partitionBy(*keys, "_bkt").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy(*keys, "_bkt", *order)
    return (parts.join(offsets, [*keys, "_bkt"])
            .withColumns({name: (F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(upto) - F.sum(f"_v_{name}").over(equal)).cast("long")
                          for name in values})
            .drop("_bkt", *[f"_{kind}_{name}" for name in values for kind in "vo"]))


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Pairs of [lo, hi) intervals of ``left`` and ``right`` that overlap within a key.

    Intervals of one side must not overlap within a key (they are running totals); those of
    ``left`` may if they are one long. Returns keys, ``left_cols``, ``right_cols`` and ``amount``
    (overlap length). Rows with a null key overlap nothing.
    """
    keys = list(keys)

    def starts(df: DataFrame, cols: Sequence[str], side: str) -> DataFrame:
        known = df.filter(F.col("lo") < F.col("hi")).dropna(subset=keys)
        return known.select(*keys, F.col("lo").alias("_at"), F.struct("hi", *cols).alias(side))

    both = materialize(starts(left, left_cols, "_left").unionByName(starts(right, right_cols, "_right"), allowMissingColumns=True))
    parts = materialize(both.repartitionByRange(*keys, "_at").withColumn("_part", F.spark_partition_id()))

    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    latest = parts.groupBy(*keys, "_part").agg(*[
        F.max_by(side, F.when(F.col(side).isNotNull(), F.col("_at"))).alias(side) for side in ("_left", "_right")])
    carried = latest.select(*keys, "_part", *[
        F.last(side, ignorenulls=True).over(earlier).alias(f"{side}_before") for side in ("_left", "_right")])
    carried = carried.dropna("all", subset=["_left_before", "_right_before"])

    order = Window.partitionBy(*keys, "_part").orderBy("_at")
    open_left = F.last("_left", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, -1))
    open_right = F.last("_right", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    pairs = (parts.withColumns({"_open_left": open_left, "_open_right": open_right})
             .join(carried, [*keys, "_part"], "left")
             .withColumn("_l", F.coalesce("_left", "_open_left", "_left_before"))
             .withColumn("_r", F.coalesce("_right", "_open_right", "_right_before")))
    amount = F.least("_l.hi", "_r.hi") - F.col("_at")
    return (pairs.withColumn("amount", amount.cast("long")).filter((F.col("amount") > 0) & F.col("_l").isNotNull() & F.col("_r").isNotNull())
            .select(*keys, *[F.col(f"_l.{c}").alias(c) for c in left_cols], *[F.col(f"_r.{c}").alias(c) for c in right_cols], "amount"))
