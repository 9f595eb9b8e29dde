"""Mixing sources to target weights: training order from weights that change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3
_HASH_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedule: DataFrame, budget: Column | None = None) -> DataFrame:
    """Words to take from each source: the schedule's mean weights, within what a source has.

    ``sizes`` has source and source_size, ``schedule`` source, start_weight and end_weight; the
    weight moves in a straight line from start to end of the training. The budget (by
    default all words) is shared by mean weight. No target exceeds ``MOST_EPOCHS`` times its
    source; what is cut off goes to the others by weight, until it fits.
    """
    whole = Window.partitionBy()
    # Sources that fill up first stand first. If all before a source are full, the rest of
    # the budget is shared at ``level`` words per unit of weight.
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (sizes.join(schedule, sizes["source"].eqNullSafe(schedule["source"])).drop(schedule["source"])
               .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
               .withColumn("limit", F.lit(float(MOST_EPOCHS)) * F.col("source_size"))
               .withColumn("need", F.col("limit") / F.col("weight"))
               .withColumn("budget", (budget if budget is not None else F.sum("source_size").over(whole)).cast("double")))
    level = ((F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("need") <= F.col("level"))
    settled = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("need"))).over(whole)
    return levelled.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(
        F.least("limit", F.col("weight") * settled))).select("source", "source_size", "start_weight", "end_weight", "target")


def training_mix(docs: DataFrame, schedule: DataFrame, sizes: DataFrame | None = None, id_col: str = "doc_id",
                 size_col: str = "size") -> DataFrame:
    """Add source_size, target, copies, taken and positions to the documents.

    A source is a line of words: its documents in an order fixed by a hash of their id,
    repeated up to ``MOST_EPOCHS`` times. The target's worth of that line is taken; a document
    at its end counts if its middle lies within. The place on the line gives a copy its time
    in training (0 to 1), by inverting the source's cumulative demand, which is the integral
    of its weight. Documents of no words are placed, but take nothing; a source whose words
    are all taken out has no positions. Null is a source like any other. Repeated rows are
    documents of their own. Columns named like the added ones are replaced;
    names that begin with ``mix_`` are reserved.
    """
    added = ("source_size", "target", "copies", "taken", "positions")
    docs = docs.drop(*added)
    if sizes is None:
        sizes = docs.groupBy("source").agg(F.sum(size_col).alias("source_size"))
    targets = source_targets(sizes, schedule)
    order = F.xxhash64(F.col(id_col))
    # The join and the running sums below share these keys, so documents are shuffled once.
    placed = docs.withColumns({"mix_order": order, "mix_part": F.shiftrightunsigned(order, 64 - _HASH_BITS),
                               "mix_source": _line_key(F.col("source"))})
    # Words before each part of a source's line; parts keep a large source from one task.
    line = Window.partitionBy("mix_source").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("mix_source", "mix_part").agg(F.sum(size_col).alias("words"))
             .withColumn("mix_before", F.coalesce(F.sum("words").over(line), F.lit(0))).drop("words")
             .join(targets.withColumn("mix_source", _line_key(F.col("source"))).drop("source")
                   .withColumnsRenamed({"start_weight": "mix_start", "end_weight": "mix_end"}), "mix_source"))
    joined = placed.join(parts, ["mix_source", "mix_part"])
    within = Window.partitionBy("mix_source", "mix_part").orderBy("mix_order", id_col, size_col)
    size = F.col(size_col)
    middle = F.col("mix_before") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - size / 2
    epochs = F.transform(F.sequence(F.lit(0), F.lit(MOST_EPOCHS - 1)), lambda e: e * F.col("source_size") + F.col("mix_middle"))
    taken = F.filter(epochs, lambda place: place < F.col("target"))
    return (joined.withColumn("mix_middle", middle).withColumn("mix_places", taken)
            .withColumn("positions", F.transform("mix_places", lambda place: _time(place / F.col("target"))))
            .withColumn("copies", F.size("mix_places").cast("long")).withColumn("taken", F.col("copies") * size)
            .drop("mix_order", "mix_part", "mix_source", "mix_before", "mix_middle", "mix_places",
                  "mix_start", "mix_end"))


def _line_key(source: Column) -> Column:
    """A source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _time(share: Column) -> Column:
    """When a source with a straight-line weight has used up this share of its demand."""
    start, end = F.col("mix_start"), F.col("mix_end")
    # Solves start * t + (end - start) * t * t / 2 = share * (start + end) / 2 for t.
    return share * (start + end) / (start + F.sqrt(start * start + (end - start) * (start + end) * share))


def in_training_order(mix: DataFrame) -> DataFrame:
    """One row per copy, with its position, sorted by it over all partitions."""
    copies = mix.withColumn("position", F.explode("positions")).drop("positions")
    return copies.orderBy("position", *[c for c in ("doc_id",) if c in mix.columns])
