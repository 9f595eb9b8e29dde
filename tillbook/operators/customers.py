"""Who the customers are: how many different ones bought, how valuable each is, and which are
stored twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import ts_lit
from tillbook.functions.intervals import running_total
from tillbook.functions.text import fold_text
from tillbook.functions.values import completed, money_sum
from tillbook.session import materialize
from tillbook.sources.tables import Tables

# Sketches of 2^12 registers estimate a number of buyers with a standard error of 1.6%.
SKETCH_SIZE = 12
# Summaries cover 1, 2, 4 ... 2^10 days, so that a range of years needs few of them.
TOP_LEVEL = 10

SEGMENTS = 5


def buyer_summaries(orders: DataFrame) -> DataFrame:
    """Sketches of the customers who bought, per shop and for all shops (``shop_id`` NULL).

    A row stands for 2^level days: those whose day number, divided by that, gives ``block``.
    Store the result; ``buyers_in_range`` answers any range from it.
    """
    days = (orders.groupBy("shop_id", F.unix_date(F.to_date("created_at")).alias("day"))
            .agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers")))
    levels = F.explode(F.array(*[F.lit(level) for level in range(TOP_LEVEL + 1)]))
    return (days.select(F.explode(F.array("shop_id", F.lit(None))).alias("shop_id"), "day", "buyers")
            .select("shop_id", "day", "buyers", levels.alias("level"))
            .groupBy("shop_id", "level", F.expr("shiftright(day, level)").alias("block"))
            .agg(F.hll_union_agg("buyers").alias("buyers")))


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Per shop and for all shops, every range of whole months between first and last order."""
    days = summaries.filter("level = 0")
    bounds = days.agg(F.trunc(F.date_from_unix_date(F.min("block")), "month").alias("first"),
                      F.trunc(F.date_from_unix_date(F.max("block")), "month").alias("last"))
    return (days.select("shop_id").distinct().crossJoin(F.broadcast(bounds)).filter("first IS NOT NULL")
            .withColumn("from_day", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")))
            .withColumn("to_month", F.explode(F.expr("sequence(from_day, last, INTERVAL 1 MONTH)")))
            .select("shop_id", "from_day", F.last_day("to_month").alias("to_day")))


def buyers_in_range(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated number of different buyers per range (shop_id, from_day, to_day, both included).

    A range is cut into the fewest stored blocks: per level at most one at each end, and whole
    blocks of the top level between. Ranges without an order have no row.
    """
    first, end = F.unix_date("from_day"), F.unix_date("to_day") + 1
    pieces = []
    for level in range(TOP_LEVEL):
        low, high = -F.shiftright(-first, level), F.shiftright(end, level)
        for odd, block in ((low, low), (high, high - 1)):
            taken = (low < high) & (odd.bitwiseAND(F.lit(1)) == 1)
            pieces.append(F.when(taken, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    low, high = -F.shiftright(-first, TOP_LEVEL), F.shiftright(end, TOP_LEVEL)
    whole = F.when(low < high, F.transform(F.sequence(low, F.greatest(low, high - 1)), lambda block: F.struct(
        F.lit(TOP_LEVEL).alias("level"), block.alias("block"))))
    blocks = F.concat(F.array_compact(F.array(*pieces)), F.coalesce(whole, F.array()))
    wanted = (ranges.select("shop_id", "from_day", "to_day").distinct()
              .select("shop_id", "from_day", "to_day", F.inline(blocks)).alias("r"))
    same = ((F.col("r.level") == F.col("s.level")) & (F.col("r.block") == F.col("s.block"))
            & F.col("r.shop_id").eqNullSafe(F.col("s.shop_id")))
    return (wanted.join(summaries.alias("s"), same)
            .groupBy("r.shop_id", "r.from_day", "r.to_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("s.buyers")).alias("est_buyers")))


def customer_segments(t: Tables, as_of: datetime) -> DataFrame:
    """Each customer's last completed order, number of orders and spend, with ranks from 1 to 5.

    A rank is one more than five times the share of customers with a smaller value, rounded down.
    """
    customers = materialize(
        t.shop_order.filter(completed() & (F.col("created_at") < ts_lit(as_of))).groupBy("customer_id")
        .agg(F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("orders"), money_sum(F.col("total_price")).alias("spend")))
    ranked = customers
    ranks = {"recency": "last_at", "frequency": "orders", "monetary": "spend"}
    for rank, value in ranks.items():
        ranked = ranked.crossJoin(F.broadcast(_rank_starts(customers, value).withColumnRenamed("starts", f"{rank}_starts")))

    def rank_of(rank: str, value: str) -> Column:
        return (1 + F.size(F.filter(f"{rank}_starts", lambda start: start <= F.col(value)))).cast("int").alias(rank)

    return ranked.select("customer_id", "last_at", "orders", "spend", *[rank_of(*names) for names in ranks.items()])


def _rank_starts(customers: DataFrame, value: str) -> DataFrame:
    """One row: the smallest value of each rank from 2 on, as far as there is one.

    Customers are counted per value, and the counts added up over ranges of values, so that
    no task sorts all of them.
    """
    counts = materialize(customers.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
                         .repartitionByRange(value).withColumn("part", F.spark_partition_id()))
    smaller = running_total(counts, [], [F.col(value)], "n", F.col("part"), lo="smaller")
    total = counts.agg(F.sum("n").alias("total"))
    reached = [F.min(F.when(F.col("smaller") * SEGMENTS >= F.col("total") * step, F.col(value))) for step in range(1, SEGMENTS)]
    return smaller.crossJoin(F.broadcast(total)).agg(F.array_compact(F.array(*reached)).alias("starts"))


CUSTOMER_SEGMENTS_SQL = """
WITH c AS (SELECT customer_id, max(created_at) AS last_at, count(*) AS orders, sum(total_price)::DECIMAL(28,2) AS spend
           FROM shop_order WHERE status = 'thành công' AND created_at < TIMESTAMP '2026-06-30 12:00:00' GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_at) - 1) // count(*) OVER ())::INT AS recency,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS monetary
FROM c
"""


def plain_phone(phone: Column | str) -> Column:
    """Digits only, the country code +84 written as the leading 0."""
    local = F.regexp_replace(phone, r"^\s*\+\s*84", "0")
    return F.regexp_replace(local, "[^0-9]", "")


def same_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers (id, name, phone) that are taken for one person.

    Names count without case, accents, spacing and order of their parts. Either the phones are
    equal and the names differ in one letter at most, or the names are equal and the phones
    differ in one digit at most. Each customer gets a key for every place where the difference
    may be, with that place blanked out; two rows are such a pair exactly if they share a key.
    So only rows that belong together meet, however common a name is. Customers without a name
    or phone are in no pair.
    """
    words = F.split(F.translate(fold_text("name"), "đ", "d"), r"(?U)\s+")
    known = (customers.select("id", F.array_sort(F.array_remove(words, "")).alias("words"), plain_phone("phone").alias("phone"))
             .filter((F.size("words") > 0) & (F.col("phone") != "")))

    def blanked(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda place: F.overlay(text, F.lit("_"), place, F.lit(1)))

    def with_word(place: Column, word: Column) -> Column:
        others = F.filter("words", lambda _, other: other != place)
        return F.array_join(F.array_sort(F.concat(others, F.array(word))), " ")

    names = F.flatten(F.transform("words", lambda word, place: F.transform(blanked(word), lambda changed: with_word(place, changed))))
    keys = F.concat(F.transform(names, lambda name: F.struct(name.alias("name"), F.col("phone").alias("phone"))),
                    F.transform(blanked(F.col("phone")), lambda phone: F.struct(
                        F.array_join("words", " ").alias("name"), phone.alias("phone"))))
    # Two hashes, 128 bits in all, stand for a key: they take less room than name and phone.
    hashes = F.transform(keys, lambda key: F.struct(
        F.xxhash64(key["name"], key["phone"]).alias("key"), F.xxhash64(key["phone"], key["name"]).alias("check")))
    # A customer has some thirty keys, which the size of the table does not show: never broadcast them.
    keyed = known.select("id", F.inline(F.array_distinct(hashes))).repartition("key", "check").hint("merge")
    return (keyed.withColumnRenamed("id", "customer_a").join(keyed.withColumnRenamed("id", "customer_b"), ["key", "check"])
            .filter("customer_a < customer_b").select("customer_a", "customer_b").distinct())
