"""Order-dependent admission decided by bounds, for all requests at once.

Whether a request gets its stock depends on which earlier requests got theirs. Most cases are
clear without knowing that in full: a request that fits even if every earlier one is accepted
is accepted, and one that doesn't fit even if no undecided earlier one is accepted is refused.
Every decision narrows the bounds for later requests, so the same step decides more when it is
repeated. It consists of running totals per stock key, which split hot keys by hour; no task
walks through a whole shop. Once few lines are open, a replay in order is quicker than another
step: they go to :mod:`tillbook.operators.admission`, with the stock that the decided requests have
taken already subtracted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.ids import hour_bucket
from tillbook.functions.intervals import earlier_totals, overlap_join
from tillbook.session import materialize

ORDER = ["received_at", "request_id"]
# So many lines take a single task seconds to replay. Both ways give the same decisions.
FEW_LINES = 50_000
# Two steps have to decide this share of the open lines to be worth another two.
LEAST_PROGRESS = 0.05
_SHOP_KEY = ["shop_id", "product_id"]
_WAREHOUSE_KEY = ["shop_id", "warehouse_id", "product_id"]
_WRITEOFF_KEY = ["product_id", "warehouse_id"]


def _repeat(step: Callable[[DataFrame], DataFrame], state: DataFrame, is_open: str) -> DataFrame:
    """Apply the step, storing each result, until few lines are open or hardly any get decided."""
    state = materialize(state)
    count = state.where(is_open).count()
    while count > FEW_LINES:
        # What one step accepts lets the next one refuse, so progress shows after two.
        state = materialize(step(materialize(step(state))))
        before, count = count, state.where(is_open).count()
        if before - count < LEAST_PROGRESS * before:
            break
    return state


def _units(condition: Column) -> Column:
    """The line's positive quantity where the condition holds, else 0."""
    return F.when(condition & (F.col("quantity") > 0), F.col("quantity")).otherwise(0).cast("long")


def _shop_stock(lines: DataFrame, takers: dict[str, Column]) -> DataFrame:
    """Add, per name, the units each line finds if the earlier lines that its condition selects were sold.

    A sold line takes its quantity from every lot that it matches: the unexpired ones, and
    those with its own expiry date.
    """
    units = {name: _units(condition) for name, condition in takers.items()}
    found = earlier_totals(lines, _SHOP_KEY, ORDER, hour_bucket(), {f"{n}_u": u for n, u in units.items()})
    found = earlier_totals(found.withColumn("dated", F.coalesce(F.col("expiry_class").cast("string"), F.lit(""))),
                           [*_SHOP_KEY, "dated"], ORDER, hour_bucket(), {f"{n}_e": u for n, u in units.items()})
    left = {n: F.col("sum_u") - F.col("n_u") * F.col(f"{n}_u") + F.when(
        F.col("expiry_class").isNotNull(), F.col("sum_e") - F.col("n_e") * F.col(f"{n}_e")).otherwise(0) for n in takers}
    return found.withColumns(left).drop("dated")


def settle_shop_orders(lines: DataFrame) -> DataFrame:
    """Add ``accepted`` to the contended lines of shop checkouts: true, false, or null if still open.

    ``lines`` has request_id, received_at, shop_id, product_id, expiry_class, quantity, the stock
    figures sum_u, n_u, sum_e and n_e, and ``doomed`` for requests refused for another reason.
    """
    order = Window.partitionBy("request_id")

    def step(state: DataFrame) -> DataFrame:
        bounded = _shop_stock(state, {"least": F.coalesce("accepted", F.lit(True)), "most": F.coalesce("accepted", F.lit(False))})
        refused = F.max(F.col("quantity") > F.col("most")).over(order)
        fits = F.min(F.col("quantity") <= F.col("least")).over(order)
        return bounded.withColumn("accepted", F.coalesce(
            "accepted", F.when(refused, F.lit(False)).when(fits, F.lit(True)))).select(*state.columns)

    return _repeat(step, lines.withColumn("accepted", F.when(F.col("doomed"), F.lit(False))), "accepted is null")


def open_shop_orders(state: DataFrame) -> DataFrame:
    """The lines still open, with the stock that decided requests before them have left."""
    sold = F.coalesce("accepted", F.lit(False))
    return (_shop_stock(state, {"left": sold}).where("accepted is null")
            .withColumns({"sum_u": F.col("sum_u") - F.col("n_u") * F.col("left_u"),
                          "sum_e": F.col("sum_e") - F.col("n_e") * F.col("left_e")}).select(*state.columns))


def first_uncovered_lines(state: DataFrame) -> DataFrame:
    """Per request the first line that its stock did not cover, once every request is decided."""
    return (_shop_stock(state, {"left": F.col("accepted")}).where(F.col("quantity") > F.col("left"))
            .groupBy("request_id").agg(F.min("line_no").alias("uncovered_line_no")))


def settle_warehouse_orders(lines: DataFrame) -> DataFrame:
    """Add ``settled``, ``accepted``, ``kept``, ``reason``, ``least`` and ``most`` to contended lines of warehouse checkouts.

    ``lines`` has request_id, received_at, shop_id, warehouse_id, product_id, quantity, n_free
    (lines of the order that are kept in any case), pos0 and neg0 (the positive and negative
    units of the key). A line is skipped if it asks for more than is available; an order is
    refused if no line is left, or if those left need more of a product than its positive
    lots hold. ``least`` and ``most`` bound the units that the line takes.
    """
    added = {"settled": F.lit(False), "accepted": F.lit(None).cast("boolean"), "kept": F.lit(False),
             "reason": F.lit(None).cast("string"), "least": F.lit(0).cast("long"), "most": _units(F.lit(True))}
    order, product = Window.partitionBy("request_id"), Window.partitionBy("request_id", "product_id")
    quantity, available = F.col("quantity"), F.col("pos0") + F.col("neg0")

    def step(state: DataFrame) -> DataFrame:
        bounded = earlier_totals(state, _WAREHOUSE_KEY, ORDER, hour_bucket(), {"low": F.col("least"), "high": F.col("most")})
        bounded = bounded.withColumns({
            "stays": F.coalesce(quantity <= available - F.col("high"), F.lit(True)),
            "skipped": F.coalesce(quantity > available - F.col("low"), F.lit(False))})
        bounded = bounded.withColumns({
            "need_low": F.sum(_units(F.col("stays"))).over(product),
            "need_high": F.sum(_units(~F.col("skipped"))).over(product)})
        short = F.max((F.col("need_low") > 0) & (F.col("need_low") > F.col("pos0") - F.col("low"))).over(order)
        covered = F.min((F.col("need_high") == 0) | (F.col("need_high") <= F.col("pos0") - F.col("high"))).over(order)
        empty = (F.col("n_free") == 0) & F.min("skipped").over(order)
        filled = (F.col("n_free") > 0) | F.max("stays").over(order)
        bounded = bounded.withColumns({
            "reason": F.when(empty, F.lit("no_valid_items")).when(short, F.lit("shortfall")),
            "accepted": F.when(empty | short, F.lit(False)).when(filled & covered, F.lit(True)),
            "clear": F.min(F.col("stays") | F.col("skipped")).over(order)})
        sold = F.coalesce("accepted", F.lit(False))
        return bounded.withColumns({
            "settled": F.col("accepted").isNotNull() & (~sold | F.col("clear")),
            "kept": sold & F.col("stays"),
            "least": _units(sold & F.col("stays")),
            "most": _units(F.coalesce("accepted", F.lit(True)) & ~F.col("skipped"))}).select(*state.columns)

    return _repeat(step, lines.withColumns(added), "not settled")


def open_warehouse_orders(state: DataFrame) -> DataFrame:
    """The lines still open, with the stock that settled requests before them have left."""
    sold = F.when(F.col("settled"), F.col("least")).otherwise(0)
    return (earlier_totals(state, _WAREHOUSE_KEY, ORDER, hour_bucket(), {"sold": sold}).where("not settled")
            .withColumn("pos0", F.col("pos0") - F.col("sold")).select(*state.columns))


def writeoff_room(requests: DataFrame, lots: DataFrame, policy: str) -> DataFrame:
    """Add ``room``: how much earlier write-offs may have taken for this one still to fit; NULL if it never fits.

    Under 'each_lot' a write-off takes its quantity from every lot that still has stock, so
    after T units the lots hold sum(max(lot - T, 0)), whatever the order of the T. This falls
    along straight pieces between the lots' sizes; the piece that holds the quantity gives the
    room. Under 'fefo' stock falls by what is taken. Pieces are made from the distinct sizes
    of a key's lots, and looked up once per distinct quantity.
    """
    if policy == "fefo":
        stock = lots.groupBy(*_WRITEOFF_KEY).agg(F.sum("quantity").alias("stock"))
        room = F.when(F.col("quantity") <= F.col("stock"), F.col("stock") - F.col("quantity"))
        return requests.join(stock, _WRITEOFF_KEY, "left").withColumn("room", room).drop("stock")
    larger = Window.partitionBy(*_WRITEOFF_KEY).orderBy(F.col("size").desc())
    sizes = lots.groupBy(*_WRITEOFF_KEY, F.col("quantity").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    pieces = (sizes.withColumns({"units": F.sum(F.col("n") * F.col("size")).over(larger), "lots": F.sum("n").over(larger),
                                 "next_size": F.lead("size", 1, 0).over(larger)})
              .withColumn("hi", F.col("units") - F.col("lots") * F.col("next_size"))
              .withColumn("lo", F.lag("hi", 1, 0).over(larger)))
    asked = requests.select(*_WRITEOFF_KEY, "quantity").distinct().withColumns({"lo": F.col("quantity") - 1, "hi": F.col("quantity")})
    found = overlap_join(asked, pieces, _WRITEOFF_KEY, ["quantity"], ["units", "lots"])
    room = F.floor((F.col("units") - F.col("quantity")) / F.col("lots"))
    return requests.join(found.select(*_WRITEOFF_KEY, "quantity", room.alias("room")), [*_WRITEOFF_KEY, "quantity"], "left")


def settle_writeoffs(requests: DataFrame) -> DataFrame:
    """Add ``accepted`` to write-offs with their ``room``: true, false, or null if still open."""
    def step(state: DataFrame) -> DataFrame:
        bounded = earlier_totals(state, _WRITEOFF_KEY, ORDER, hour_bucket(), {
            "low": _units(F.coalesce("accepted", F.lit(False))), "high": _units(F.coalesce("accepted", F.lit(True)))})
        return bounded.withColumn("accepted", F.coalesce("accepted", F.when(F.col("high") <= F.col("room"), F.lit(True)).when(
            F.col("low") > F.col("room"), F.lit(False)))).select(*state.columns)

    return _repeat(step, requests.withColumn("accepted", F.when(F.col("room").isNull(), F.lit(False))), "accepted is null")


def open_writeoffs(state: DataFrame) -> DataFrame:
    """The write-offs still open, with their ``room`` less what decided ones before them took."""
    taken = _units(F.coalesce("accepted", F.lit(False)))
    return (earlier_totals(state, _WRITEOFF_KEY, ORDER, hour_bucket(), {"taken": taken}).where("accepted is null")
            .withColumn("room", F.col("room") - F.col("taken")).select(*state.columns))
