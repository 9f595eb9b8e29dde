"""Checkout and write-off: screening, validation, pricing, codes, FEFO and stock deduction.

Two checkouts exist. The warehouse checkout screens lines leniently (unsellable lines are
skipped), allocates stock first-expiring-first-out and undoes an order that falls short.
The shop checkout validates strictly (one bad line refuses the order), rounds tax to whole
dong, numbers orders per shop and subtracts each line's full quantity from every matching
lot, so lots can go negative. The write-off does the same over-deduction per warehouse.

Batches must equal running the requests one at a time. Stock-independent checks are
columns; a stock key is *contended* when the batch's demand could exceed what it holds.
Checkouts touching contended keys are decided by bounds on what earlier ones take
(:mod:`tillbook.operators.settling`). Only what these leave open, and contended write-offs, are
replayed in order, per warehouse, shop or (product, warehouse), by
:mod:`tillbook.operators.admission`. Everything else, including the lot-level FEFO allocation
(an interval-overlap join), is plain Spark.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_lit, sellable_expiry, writeoff_expiry
from tillbook.functions.ids import hour_bucket, ordered_rank
from tillbook.functions.intervals import overlap_join, running_total
from tillbook.functions.text import is_blank, is_blank_id
from tillbook.functions.values import PAYMENT_METHODS, PROCESSING, TAX_RATE
from tillbook.operators import admission, settling
from tillbook.operators.changes import ChangeSet, first_failing, new_ids, rejects_of
from tillbook.schemas import MONEY, TABLE_SCHEMAS
from tillbook.session import materialize
from tillbook.sources.requests import RequestLog, duckdb_items_sql, duckdb_kind_sql, item_rows
from tillbook.sources.tables import Tables

# Fallback code and name for a line whose product is unknown, in the warehouse checkout.
UNKNOWN_PRODUCT_CODE = "N/A"
UNKNOWN_PRODUCT_NAME = "Unknown"
# The far future, standing in for "never expires" when ordering lots by expiry.
NEVER = "9999-12-31"
WH_KEY = ["product_id", "shop_id", "warehouse_id"]
ORDER = ["received_at", "request_id"]
LINE_ORDER = ["received_at", "request_id", "line_no"]
CHECKOUT_LINE = ["request_id", "user_id", "received_at", "shop_id", "warehouse_id", "line_no", "product_id",
                 "product_code", "product_name", "quantity", "price"]


def _as_table(df: DataFrame, table: str) -> DataFrame:
    cols = []
    for f in TABLE_SCHEMAS[table].fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _valid_payment() -> Column:
    return F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False))


def _no_items() -> Column:
    return F.coalesce(F.size("items"), F.lit(0)) <= 0


# Pricing -----------------------------------------------------------------------------------

def tax_of(subtotal: Column, rounding: str) -> Column:
    """8% of the subtotal, half up to cents ('cents') or to whole dong ('whole')."""
    scale = 2 if rounding == "cents" else 0
    return F.round(subtotal * F.lit(TAX_RATE).cast("decimal(3,2)"), scale).cast(MONEY)


def price_lines(lines: DataFrame) -> DataFrame:
    """line_total = price x quantity, exact; NULL when either is missing."""
    return lines.withColumn("line_total", (F.col("price") * F.col("quantity")).cast(MONEY))


def price_orders(log: RequestLog) -> DataFrame:
    """Subtotal, tax and total per checkout ('cents') and shop checkout ('whole') request."""
    parts = []
    for kind, rounding in (("checkout", "cents"), ("staff_checkout", "whole")):
        reqs = log.kind(kind).select("request_id")
        lines = price_lines(log.items(kind)).groupBy("request_id").agg(
            F.sum("line_total").alias("_sub"))
        sub = F.coalesce(F.col("_sub"), F.lit(0)).cast(MONEY)
        tax = tax_of(sub, rounding)
        parts.append(reqs.join(lines, "request_id", "left").select(
            "request_id", sub.alias("subtotal"), tax.alias("tax"),
            (sub + tax).cast(MONEY).alias("total_price")))
    return parts[0].unionByName(parts[1])


# Product snapshot and order codes ----------------------------------------------------------

def snapshot_products(t: Tables, lines: DataFrame, fallback: str) -> DataFrame:
    """Copy the product's current code and name onto lines.

    ``fallback`` 'unknown' gives N/A / Unknown for unknown products (warehouse checkout);
    'request' keeps the line's own code and name (shop checkout).
    """
    products = t.product.select(F.col("id").alias("product_id"), F.col("code").alias("_code"),
                                F.col("name").alias("_name"), F.lit(True).alias("_known"))
    joined = lines.join(products, "product_id", "left")
    if fallback == "unknown":
        code, name = F.lit(UNKNOWN_PRODUCT_CODE), F.lit(UNKNOWN_PRODUCT_NAME)
    else:
        code, name = F.col("product_code"), F.col("product_name")
    known = F.col("_known").isNotNull()
    return (joined.withColumn("snap_code", F.when(known, F.col("_code")).otherwise(code))
            .withColumn("snap_name", F.when(known, F.col("_name")).otherwise(name))
            .drop("_code", "_name", "_known"))


def snapshot_order_lines(t: Tables, log: RequestLog) -> DataFrame:
    parts = []
    for kind, fallback in (("checkout", "unknown"), ("staff_checkout", "request")):
        snap = snapshot_products(t, log.items(kind), fallback)
        parts.append(snap.select("request_id", "line_no", "product_id",
                                 F.col("snap_code").alias("product_code"),
                                 F.col("snap_name").alias("product_name")))
    return parts[0].unionByName(parts[1])


# Multiplier and offset that spread request ids over the 1,000 short codes.
SHORT_CODE_MULTIPLIER = 7919
SHORT_CODE_OFFSET = 104729


def short_code(request_id: Column) -> Column:
    """'ORD' + three digits chosen from the request id; codes may repeat."""
    spread = F.pmod(request_id * F.lit(SHORT_CODE_MULTIPLIER) + F.lit(SHORT_CODE_OFFSET),
                    F.lit(1000))
    return F.format_string("ORD%03d", spread)


def sequence_codes(t: Tables, orders: DataFrame) -> DataFrame:
    """'ORD<shop>-<n>' with n = the shop's stored orders + rank in the batch, >= 4 digits."""
    counts = t.shop_order.groupBy("shop_id").agg(F.count(F.lit(1)).alias("_stored"))
    ranked = ordered_rank(orders, ORDER, hour_bucket(), partition_cols=["shop_id"],
                          rank_col="_n")
    n = F.coalesce(F.col("_stored"), F.lit(0)) + F.col("_n")
    return (ranked.join(counts, "shop_id", "left")
            .withColumn("code", F.format_string("ORD%d-%04d", F.col("shop_id"), n))
            .drop("_n", "_stored"))


def assign_order_codes(t: Tables, orders: DataFrame) -> DataFrame:
    """Codes for new orders (request_id, received_at, shop_id, style)."""
    seq = sequence_codes(t, orders.filter(F.col("style") == F.lit("sequence")))
    short = (orders.filter(F.col("style") == F.lit("short"))
             .withColumn("code", short_code(F.col("request_id"))))
    return seq.unionByName(short).select("request_id", "shop_id", "code")


def new_order_requests(t: Tables, log: RequestLog) -> DataFrame:
    """Every parsed checkout as a new order: warehouse ones short-coded, shop ones in sequence."""
    wh = log.kind("checkout").select("request_id", "received_at", "shop_id",
                                     F.lit("short").alias("style"))
    users = t.app_user.select(F.col("id").alias("user_id"), "shop_id")
    shop = (log.kind("staff_checkout").join(users, "user_id")
            .filter(F.col("shop_id").isNotNull())
            .select("request_id", "received_at", "shop_id", F.lit("sequence").alias("style")))
    return wh.unionByName(shop)


# FEFO allocation ---------------------------------------------------------------------------

def fefo_lots(t: Tables, as_of: datetime) -> DataFrame:
    """Positive sellable warehouse lots with running totals [lo, hi) in FEFO order per key."""
    lots = t.stock_lot.filter((F.col("quantity") > 0) & F.col("warehouse_id").isNotNull()
                              & sellable_expiry("expiry_date", as_of))
    expiry = F.coalesce(F.col("expiry_date"), date_lit(datetime.fromisoformat(NEVER).date()))
    lots = lots.select(F.col("id").alias("lot_id"), *WH_KEY, "quantity", "expiry_date")
    return running_total(lots, WH_KEY, [F.col("expiry_date").asc_nulls_last(), F.col("lot_id")],
                         "quantity", expiry)


def allocate_fefo(t: Tables, lines: DataFrame, as_of: datetime) -> DataFrame:
    """Allocate lines (request_id, line_no, received_at, product_id, shop_id, warehouse_id,
    quantity) to lots first-expiring-first; one row per (line, lot) taken and one row with
    lot_id NULL for any unmet need. Lines with quantity <= 0 allocate nothing."""
    # The lines feed several branches of the interval join: store them once.
    demand = materialize(lines.filter(F.col("quantity") > 0).select(
        "request_id", "line_no", "received_at", *WH_KEY, "quantity"))
    demand = running_total(demand, WH_KEY, LINE_ORDER, "quantity", hour_bucket())
    lots = fefo_lots(t, as_of)
    taken = overlap_join(demand.select(*WH_KEY, "request_id", "line_no", "lo", "hi"),
                         lots.select(*WH_KEY, "lot_id", "lo", "hi"), WH_KEY,
                         ["request_id", "line_no"], ["lot_id"])
    supply = lots.groupBy(*WH_KEY).agg(F.max("hi").alias("_supply"))
    short = (demand.join(supply, WH_KEY, "left")
             .withColumn("_s", F.coalesce("_supply", F.lit(0)))
             .select("request_id", "line_no", F.lit(None).cast("long").alias("lot_id"),
                     (F.col("hi") - F.greatest(F.col("lo"), F.col("_s"))).alias("amount"))
             .filter(F.col("amount") > 0))
    return (taken.select("request_id", "line_no", "lot_id", "amount").unionByName(short)
            .select("request_id", F.col("line_no").cast("int").alias("line_no"), "lot_id",
                    F.col("amount").cast("long").alias("quantity")))


def checkout_lines(log: RequestLog) -> DataFrame:
    return log.items("checkout").select(*CHECKOUT_LINE)


# Warehouse checkout ------------------------------------------------------------------------

def warehouse_stock(t: Tables, as_of: datetime) -> DataFrame:
    """Per (product, shop, warehouse): available (sellable, negatives count) and positive."""
    sell = sellable_expiry("expiry_date", as_of)
    q = F.col("quantity")
    return (t.stock_lot.filter(F.col("warehouse_id").isNotNull()).groupBy(*WH_KEY)
            .agg(F.coalesce(F.sum(F.when(sell, q)), F.lit(0)).alias("avail0"),
                 F.coalesce(F.sum(F.when(sell & (q > 0), q)), F.lit(0)).alias("pos0"))
            .withColumn("_lot", F.lit(True)))


def _warehouse_header_reason() -> Column:
    return first_failing([
        (is_blank_id("user_id"), "no_user"),
        (is_blank_id("customer_id") | is_blank_id("shop_id") | is_blank_id("warehouse_id")
         | _no_items(), "missing_field"),
        (~_valid_payment(), "bad_payment"),
    ])


def _screened_lines(t: Tables, log: RequestLog, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """(requests with header reason, lines with static_ok and snapshot stock)."""
    reqs = log.kind("checkout").withColumn("header_reason", _warehouse_header_reason())
    lines = item_rows(reqs, "checkout").filter(F.col("request_id").isNotNull()).select(
        *CHECKOUT_LINE, F.col("expiry_date").alias("item_expiry"), "header_reason", "total")
    lines = lines.join(warehouse_stock(t, as_of), WH_KEY, "left")
    static_ok = (F.col("_lot").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0)
                 & (F.col("item_expiry").isNull() | (F.col("item_expiry").cast("timestamp_ntz") >= F.lit(as_of))))
    lines = (lines.withColumn("static_ok", F.coalesce(static_ok, F.lit(False)))
             .withColumn("avail0", F.coalesce("avail0", F.lit(0)))
             .withColumn("pos0", F.coalesce("pos0", F.lit(0))))
    return reqs, lines


def screen_order_items(t: Tables, log: RequestLog, as_of: datetime) -> DataFrame:
    """Lenient screening of each checkout against the unchanged lot snapshot.

    A request without items has one row, with line_no NULL.
    """
    reqs, lines = _screened_lines(t, log, as_of)
    lines = lines.withColumn(
        "line_ok", F.col("static_ok")
        & ~F.coalesce(F.col("quantity") > F.col("avail0"), F.lit(False)))
    any_ok = lines.groupBy("request_id").agg(F.max(F.col("line_ok").cast("int")).alias("_any"))
    reason = F.coalesce(F.col("header_reason"),
                        F.when(F.coalesce(F.col("_any"), F.lit(0)) == 0, F.lit("no_valid_items")))
    per_req = reqs.join(any_ok, "request_id", "left").select(
        "request_id", reason.alias("request_reason"))
    return (per_req.join(lines.select("request_id", "line_no", "line_ok"), "request_id", "left")
            .select("request_id", "line_no",
                    (F.coalesce("line_ok", F.lit(False)) & F.col("request_reason").isNull()).alias("kept"),
                    "request_reason"))


def _admitted_warehouse_lines(hot: DataFrame) -> DataFrame:
    """The decision on each contended line and its order: by bounds, and by replay for the rest."""
    def replayed(lines: DataFrame) -> DataFrame:
        return (lines.repartition("shop_id", "warehouse_id")
                .sortWithinPartitions("shop_id", "warehouse_id", *LINE_ORDER)
                .mapInPandas(admission.replay_warehouse_checkout, admission.WAREHOUSE_REPLAY_SCHEMA))

    hot = materialize(hot)
    if hot.count() <= settling.FEW_LINES:
        return replayed(hot)
    state = settling.settle_warehouse_orders(hot)
    decided = state.filter("settled").select("request_id", "line_no", "kept", "accepted", "reason")
    return decided.unionByName(replayed(settling.open_warehouse_orders(state).select(*hot.columns)))


def checkout_warehouse(t: Tables, log: RequestLog, as_of: datetime) -> ChangeSet:
    """Whole warehouse checkout, equal to running the requests one at a time."""
    reqs, lines = _screened_lines(t, log, as_of)
    reqs = materialize(reqs.drop("items", "body"))
    lines = materialize(lines)
    live = lines.filter(F.col("header_reason").isNull() & F.col("static_ok"))
    demand = live.groupBy(*WH_KEY).agg(
        F.sum(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))).alias("_demand"),
        F.first("avail0").alias("_avail0"))
    contended_keys = (demand.filter(F.col("_demand") > F.col("_avail0"))
                      .select(*WH_KEY, F.lit(True).alias("contended")))
    live = (live.join(contended_keys, WH_KEY, "left")
            .withColumn("contended", F.coalesce("contended", F.lit(False))))
    per_req = live.groupBy("request_id").agg(
        F.sum((~F.col("contended")).cast("int")).alias("n_free"))
    live = live.join(per_req, "request_id")
    hot = live.filter(F.col("contended")).select(
        "request_id", "received_at", "shop_id", "warehouse_id", "line_no", "product_id",
        "quantity", "n_free", "pos0", (F.col("avail0") - F.col("pos0")).alias("neg0"))
    replayed = materialize(_admitted_warehouse_lines(hot))
    replay_lines = replayed.select("request_id", "line_no", F.col("kept").alias("_r_kept"))
    replay_orders = replayed.groupBy("request_id").agg(
        F.first("accepted").alias("_r_accepted"), F.first("reason").alias("_r_reason"))
    # Kept lines: static checks, and the replay's decision on contended keys.
    lines_kept = (live.join(replay_lines, ["request_id", "line_no"], "left")
                  .withColumn("kept", F.when(F.col("contended"), F.coalesce("_r_kept", F.lit(False)))
                              .otherwise(F.lit(True))))
    n_kept = lines_kept.groupBy("request_id").agg(
        F.sum(F.col("kept").cast("int")).alias("lines_kept"))
    decided = (reqs.select("request_id", "user_id", "received_at", "customer_id", "shop_id",
                           "payment_method", "total", "header_reason")
               .join(replay_orders, "request_id", "left").join(n_kept, "request_id", "left"))
    reason = F.coalesce(
        F.col("header_reason"),
        F.when(F.col("_r_accepted").isNotNull(), F.col("_r_reason")),
        F.when(F.coalesce(F.col("lines_kept"), F.lit(0)) == 0, F.lit("no_valid_items")))
    decided = materialize(decided.withColumn("reason", reason))
    lines_kept = materialize(lines_kept)
    accepted = decided.filter(F.col("reason").isNull())
    kept = (lines_kept.filter(F.col("kept"))
            .join(accepted.select("request_id"), "request_id", "left_semi"))
    # Pricing with the zero-total guard.
    priced = price_lines(kept).groupBy("request_id").agg(F.sum("line_total").alias("_sub"))
    orders = accepted.join(priced, "request_id", "left")
    sub = F.coalesce(F.col("_sub"), F.lit(0)).cast(MONEY)
    tax = tax_of(sub, "cents")
    stays_zero = (F.coalesce(F.abs(sub - F.col("total")) <= F.lit(0.01), F.lit(True))
                  & (F.abs(tax) <= F.lit(0.01)))
    orders = (orders.withColumn("tax_out", F.when(stays_zero, F.lit(0)).otherwise(tax).cast(MONEY))
              .withColumn("total_out", F.when(stays_zero, F.lit(0)).otherwise(sub + tax).cast(MONEY)))
    # Numbered once: the new rows, the stock and the report all derive from these copies.
    orders = materialize(new_ids(orders, t.shop_order, "id", "order_id"))
    new_orders = _as_table(orders.select(
        F.col("order_id").alias("id"), short_code(F.col("request_id")).alias("code"),
        "customer_id", "shop_id", F.col("total_out").alias("total_price"),
        F.col("tax_out").alias("tax"), "payment_method", F.lit(PROCESSING).alias("status"),
        F.col("user_id").alias("created_by"), F.col("received_at").alias("created_at")),
        "shop_order")
    # Lines and lots.
    kept = kept.join(orders.select("request_id", "order_id"), "request_id")
    kept = materialize(new_ids(snapshot_products(t, price_lines(kept), "unknown"), t.order_line, "id",
                               "line_id", order=("received_at", "request_id", "line_no")))
    new_lines = _as_table(kept.select(
        F.col("line_id").alias("id"), "order_id", "product_id",
        F.col("snap_code").alias("product_code"), F.col("snap_name").alias("product_name"),
        "quantity", F.col("line_total").alias("total_price"),
        F.col("user_id").alias("created_by"), F.col("received_at").alias("created_at")),
        "order_line")
    taken = allocate_fefo(t, kept, as_of).filter(F.col("lot_id").isNotNull())
    per_lot = taken.groupBy("lot_id").agg(F.sum("quantity").alias("_taken"))
    lots = (t.stock_lot.join(per_lot, t.stock_lot.id == per_lot.lot_id, "left")
            .withColumn("quantity", F.col("quantity") - F.coalesce("_taken", F.lit(0)))
            .select(*t.stock_lot.columns))
    result = (decided.join(orders.select("request_id", "order_id", "total_out", "tax_out"),
                           "request_id", "left")
              .select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                      "order_id",
                      F.when(F.col("reason").isNull(), F.col("lines_kept")).cast("int")
                      .alias("lines_kept"),
                      F.col("total_out").alias("total_price"), F.col("tax_out").alias("tax")))
    changed = {"shop_order": t.shop_order.unionByName(new_orders),
               "order_line": t.order_line.unionByName(new_lines), "stock_lot": lots}
    return ChangeSet(result, changed, rejects_of(decided),
                     {"shop_order": new_orders, "order_line": new_lines})


# Shop checkout -----------------------------------------------------------------------------

def _staff_lines(t: Tables, log: RequestLog, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """(requests with header reason and shop, lines with static failure and stock figures)."""
    users = t.app_user.select(F.col("id").alias("user_id"), F.col("shop_id").alias("shop_id"),
                              F.lit(True).alias("_user"))
    customers = t.shop_customer.select(F.col("id").alias("customer_id"),
                                       F.lit(True).alias("_customer")).distinct()
    reqs = (log.kind("staff_checkout").join(users, "user_id", "left")
            .join(customers, "customer_id", "left"))
    reqs = reqs.withColumn("header_reason", first_failing([
        (is_blank_id("user_id") | is_blank_id("customer_id") | _no_items(), "missing_field"),
        (~_valid_payment(), "bad_payment"),
        (F.col("_user").isNull() | F.col("shop_id").isNull(), "no_shop"),
        (F.col("_customer").isNull(), "unknown_customer"),
    ]))
    items = log.items("staff_checkout").drop("shop_id")
    lines = items.join(reqs.filter(F.col("header_reason").isNull())
                       .select("request_id", "shop_id"), "request_id")
    q, price = F.col("quantity"), F.col("price")
    lines = lines.withColumn("static_fail", first_failing([
        (is_blank_id("product_id") | is_blank("product_code") | is_blank("product_name")
         | q.isNull() | (q < 1) | price.isNull() | (price <= 0), "bad_line"),
        (F.col("expiry_date") < date_lit(as_of.date()), "expired"),
    ]))
    # Stock figures: unexpired lots of (product, shop), and lots with the item's own expiry
    # when that expiry lies outside the unexpired range.
    lot = t.stock_lot
    sell = sellable_expiry("expiry_date", as_of)
    positive = F.when(F.col("quantity") > 0, F.col("quantity"))
    unexpired = (lot.filter(sell).groupBy("product_id", "shop_id")
                 .agg(F.sum("quantity").alias("sum_u"), F.count(F.lit(1)).alias("n_u"),
                      F.sum(positive).alias("pos_u")))
    dated = (lot.filter(~sell).groupBy("product_id", "shop_id",
                                       F.col("expiry_date").alias("expiry_class"))
             .agg(F.sum("quantity").alias("sum_e"), F.count(F.lit(1)).alias("n_e"),
                  F.sum(positive).alias("pos_e")))
    in_u = sellable_expiry("expiry_date", as_of)
    lines = lines.withColumn("expiry_class", F.when(F.col("expiry_date").isNotNull() & ~in_u,
                                                    F.col("expiry_date")))
    lines = (lines.join(unexpired, ["product_id", "shop_id"], "left")
             .join(dated, ["product_id", "shop_id", "expiry_class"], "left"))
    for c in ("sum_u", "n_u", "pos_u", "sum_e", "n_e", "pos_e"):
        lines = lines.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    # A line whose product has no matching lot in the shop can never be covered: that
    # outcome does not depend on earlier requests, so it is decided here, not replayed.
    no_lots = (F.col("n_u") == 0) & (F.col("expiry_class").isNull() | (F.col("n_e") == 0))
    lines = lines.withColumn("static_fail", F.coalesce(
        F.col("static_fail"), F.when(no_lots & (F.col("quantity") > 0), F.lit("insufficient"))))
    return reqs, lines


def _snapshot_insufficient() -> Column:
    avail = F.col("sum_u") + F.when(F.col("expiry_class").isNotNull(), F.col("sum_e")).otherwise(0)
    return F.col("quantity") > avail


def validate_staff_orders(t: Tables, log: RequestLog, as_of: datetime) -> DataFrame:
    """Strict validation of each shop checkout against the unchanged lot snapshot."""
    reqs, lines = _staff_lines(t, log, as_of)
    failing = lines.withColumn("line_reason", F.coalesce(
        F.col("static_fail"), F.when(_snapshot_insufficient(), F.lit("insufficient"))))
    first_bad = (failing.filter(F.col("line_reason").isNotNull()).groupBy("request_id")
                 .agg(F.min_by(F.struct("line_reason", "line_no"), "line_no").alias("_b")))
    return (reqs.select("request_id", "header_reason").join(first_bad, "request_id", "left")
            .select("request_id",
                    F.coalesce("header_reason", F.col("_b.line_reason")).alias("reason"),
                    F.when(F.col("header_reason").isNull(), F.col("_b.line_no")).cast("int")
                    .alias("bad_line_no")))


def _replayed_shop_orders(hot: DataFrame, policy: str) -> DataFrame:
    """Run contended shop orders in their order; the first uncovered line of each that is refused."""
    return (hot.repartition("shop_id").sortWithinPartitions("shop_id", *LINE_ORDER)
            .mapInPandas(functools.partial(admission.replay_shop_checkout, policy=policy),
                         admission.SHOP_REPLAY_SCHEMA))


def _uncovered_each_lot(hot: DataFrame) -> DataFrame:
    """The same by bounds, with a replay of only those orders that the bounds leave open."""
    state = settling.settle_shop_orders(hot)
    replayed = _replayed_shop_orders(settling.open_shop_orders(state), "each_lot").select(
        "request_id", F.col("uncovered_line_no").isNull().alias("_fits"))
    decided = state.join(replayed, "request_id", "left").withColumn("accepted", F.coalesce("accepted", "_fits"))
    return settling.first_uncovered_lines(materialize(decided.drop("_fits")))


def checkout_shop(t: Tables, log: RequestLog, as_of: datetime,
                  policy: str = "each_lot", code_style: str = "sequence") -> ChangeSet:
    """Whole shop checkout, equal to running the requests one at a time.

    ``policy`` 'each_lot' (the back office's behaviour) takes each line's full quantity
    from every matching lot; 'fefo' takes it once, first from the lots carrying the line's
    own expiry date, then first-expiring from the unexpired lots, and conserves stock.
    ``code_style`` 'sequence' numbers orders per shop; 'short' gives them short random codes
    and stores their lines without price and category.
    """
    if policy not in ("each_lot", "fefo"):
        raise ValueError(f"unknown policy {policy!r}")
    if code_style not in ("sequence", "short"):
        raise ValueError(f"unknown code style {code_style!r}")
    reqs, lines = _staff_lines(t, log, as_of)
    reqs = materialize(reqs.drop("items", "body"))
    lines = materialize(lines)
    first_static = (lines.filter(F.col("static_fail").isNotNull()).groupBy("request_id")
                    .agg(F.min_by(F.struct("static_fail", "line_no"), "line_no").alias("_s")))
    lines = lines.join(first_static, "request_id", "left")
    # Lines whose stock check can matter: before the first static failure.
    checked = lines.filter(F.col("_s").isNull() | (F.col("line_no") < F.col("_s.line_no")))
    candidates = lines.filter(F.col("_s").isNull())
    d_u = candidates.groupBy("product_id", "shop_id").agg(F.sum("quantity").alias("_d_u"))
    d_e = (candidates.filter(F.col("expiry_class").isNotNull())
           .groupBy("product_id", "shop_id", "expiry_class").agg(F.sum("quantity").alias("_d_e")))
    if policy == "each_lot":
        worst = (F.col("sum_u") - F.col("n_u") * F.coalesce("_d_u", F.lit(0))
                 + F.when(F.col("expiry_class").isNotNull(),
                          F.col("sum_e") - F.col("n_e") * F.coalesce("_d_e", F.lit(0)))
                 .otherwise(0))
    else:
        # Each line removes at most its quantity from the lots another line can see.
        worst = (F.col("sum_u") + F.when(F.col("expiry_class").isNotNull(), F.col("sum_e"))
                 .otherwise(0) - F.coalesce("_d_u", F.lit(0)))
    tight = (checked.join(d_u, ["product_id", "shop_id"], "left")
             .join(d_e, ["product_id", "shop_id", "expiry_class"], "left")
             .filter(F.col("quantity") > worst))
    contended_keys = tight.select("product_id", "shop_id").distinct().withColumn(
        "contended", F.lit(True))
    lines = (lines.join(contended_keys, ["product_id", "shop_id"], "left")
             .withColumn("contended", F.coalesce("contended", F.lit(False))))
    can_matter = F.col("contended") & (F.col("_s").isNull() | (F.col("line_no") < F.col("_s.line_no")))
    hot = lines.filter(can_matter).select(
        "request_id", "received_at", "shop_id", "line_no", F.col("_s").isNotNull().alias("doomed"),
        "product_id", "expiry_class", "quantity", "sum_u", "n_u", "sum_e", "n_e", "pos_e")
    hot = materialize(hot)
    by_bounds = policy == "each_lot" and hot.count() > settling.FEW_LINES
    uncovered = _uncovered_each_lot(hot) if by_bounds else _replayed_shop_orders(hot, policy)
    decided = (reqs.join(first_static, "request_id", "left").join(uncovered, "request_id", "left"))
    short = F.col("uncovered_line_no").isNotNull()
    decided = decided.withColumns({
        "reason": F.coalesce("header_reason", F.when(short, F.lit("insufficient")).otherwise(F.col("_s.static_fail"))),
        "bad_line_no": F.when(F.col("header_reason").isNull(),
                              F.coalesce("uncovered_line_no", F.col("_s.line_no"))).cast("int")})
    decided = materialize(decided)
    accepted = decided.filter(F.col("reason").isNull())
    acc_lines = price_lines(lines.join(accepted.select("request_id"), "request_id", "left_semi"))
    priced = acc_lines.groupBy("request_id").agg(F.sum("line_total").alias("_sub"))
    orders = accepted.join(priced, "request_id", "left")
    sub = F.coalesce(F.col("_sub"), F.lit(0)).cast(MONEY)
    tax = tax_of(sub, "whole")
    orders = orders.withColumn("tax_out", tax).withColumn("total_out", (sub + tax).cast(MONEY))
    orders = new_ids(orders, t.shop_order, "id", "order_id")
    orders = materialize(sequence_codes(t, orders) if code_style == "sequence"
                         else orders.withColumn("code", short_code(F.col("request_id"))))
    new_orders = _as_table(orders.select(
        F.col("order_id").alias("id"), "code", "customer_id", "shop_id",
        F.col("total_out").alias("total_price"), F.col("tax_out").alias("tax"), "payment_method",
        F.lit(PROCESSING).alias("status"), F.col("user_id").alias("created_by"),
        F.col("received_at").alias("created_at")), "shop_order")
    acc_lines = acc_lines.join(orders.select("request_id", "order_id"), "request_id")
    acc_lines = materialize(new_ids(snapshot_products(t, acc_lines, "request"), t.order_line, "id", "line_id",
                                    order=("received_at", "request_id", "line_no")))
    details = ["price", "category_id"] if code_style == "sequence" else []
    new_lines = _as_table(acc_lines.select(
        F.col("line_id").alias("id"), "order_id", "product_id",
        F.col("snap_code").alias("product_code"), F.col("snap_name").alias("product_name"),
        "quantity", *details, F.col("line_total").alias("total_price"),
        F.col("user_id").alias("created_by"), F.col("received_at").alias("created_at")),
        "order_line")
    lots = (deduct_shop_rule(t, acc_lines, as_of) if policy == "each_lot"
            else deduct_shop_fefo(t, acc_lines, as_of))
    result = (decided.join(orders.select("request_id", "order_id", "code", "total_out", "tax_out"),
                           "request_id", "left")
              .select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                      "order_id", "code", F.col("total_out").alias("total_price"),
                      F.col("tax_out").alias("tax")))
    changed = {"shop_order": t.shop_order.unionByName(new_orders),
               "order_line": t.order_line.unionByName(new_lines), "stock_lot": lots}
    return ChangeSet(result, changed, rejects_of(decided, line_no="bad_line_no"),
                     {"shop_order": new_orders, "order_line": new_lines})


def deduct_shop_rule(t: Tables, demands: DataFrame, as_of: datetime) -> DataFrame:
    """Subtract every demand (product_id, shop_id, quantity[, expiry_date]) from each lot of
    the product and shop that is unexpired, or has the demand's own expiry date.

    Demand is summed per (product, shop) and per (product, shop, expiry) first, so each lot
    meets at most two pre-aggregated rows.
    """
    lost = _lost_to_shops(t.stock_lot, demands, as_of)
    return (lost.withColumn("quantity", F.col("quantity") - F.col("_lost_to_shops"))
            .select(*t.stock_lot.columns))


def _lost_to_shops(lots: DataFrame, demands: DataFrame, as_of: datetime) -> DataFrame:
    """The lots with what shop checkouts take from each, as ``_lost_to_shops``."""
    has_expiry = "expiry_date" in demands.columns
    d = demands.select("product_id", "shop_id", "quantity",
                       (F.col("expiry_date") if has_expiry else F.lit(None).cast("date"))
                       .alias("_exp"))
    per_key = d.groupBy("product_id", "shop_id").agg(F.sum("quantity").alias("_all"))
    per_exp = (d.filter(F.col("_exp").isNotNull())
               .groupBy("product_id", "shop_id", F.col("_exp").alias("expiry_date"))
               .agg(F.sum("quantity").alias("_dated")))
    minus = F.when(sellable_expiry("expiry_date", as_of), F.coalesce("_all", F.lit(0))).otherwise(
        F.coalesce("_dated", F.lit(0)))
    return (lots.join(per_key, ["product_id", "shop_id"], "left")
            .join(per_exp, ["product_id", "shop_id", "expiry_date"], "left")
            .withColumn("_lost_to_shops", minus).drop("_all", "_dated"))


def deduct_shop_fefo(t: Tables, lines: DataFrame, as_of: datetime) -> DataFrame:
    """Take each accepted line (request order) once from the shop's positive lots of its
    product: first the lots dated with the line's own (expired or today) expiry, then the
    unexpired lots first-expiring first, undated last. Both pools are running-total
    interval joins, so no key is handled by one task.
    """
    keys = ["product_id", "shop_id"]
    sell = sellable_expiry("expiry_date", as_of)
    positive = t.stock_lot.filter(F.col("quantity") > 0).select(
        F.col("id").alias("lot_id"), *keys, "quantity", "expiry_date")
    demand = materialize(lines.select(
        "request_id", "line_no", "received_at", *keys, "quantity",
        F.when(F.col("expiry_date").isNotNull() & ~sell, F.col("expiry_date"))
        .alias("expiry_class")))
    # Pool 1: lots with the line's own expiry date outside the unexpired range.
    ekeys = [*keys, "expiry_class"]
    e_lots = running_total(positive.filter(~sell).withColumnRenamed("expiry_date", "expiry_class"),
                           ekeys, ["lot_id"], "quantity", F.lit(0))
    e_need = running_total(demand.filter(F.col("expiry_class").isNotNull()), ekeys, LINE_ORDER,
                           "quantity", hour_bucket())
    from_e = overlap_join(e_need.select(*ekeys, "request_id", "line_no", "lo", "hi"),
                          e_lots.select(*ekeys, "lot_id", "lo", "hi"), ekeys,
                          ["request_id", "line_no"], ["lot_id"])
    taken_e = from_e.groupBy("request_id", "line_no").agg(F.sum("amount").alias("_from_e"))
    # Pool 2: what is left of each line, from the unexpired lots in FEFO order.
    rest = (demand.join(taken_e, ["request_id", "line_no"], "left")
            .withColumn("quantity", F.col("quantity") - F.coalesce("_from_e", F.lit(0)))
            .filter(F.col("quantity") > 0))
    u_need = running_total(rest, keys, LINE_ORDER, "quantity", hour_bucket())
    expiry = F.coalesce(F.col("expiry_date"), date_lit(datetime.fromisoformat(NEVER).date()))
    u_lots = running_total(positive.filter(sell), keys,
                           [F.col("expiry_date").asc_nulls_last(), F.col("lot_id")],
                           "quantity", expiry)
    from_u = overlap_join(u_need.select(*keys, "request_id", "line_no", "lo", "hi"),
                          u_lots.select(*keys, "lot_id", "lo", "hi"), keys,
                          ["request_id", "line_no"], ["lot_id"])
    taken = (from_e.select("lot_id", "amount").unionByName(from_u.select("lot_id", "amount"))
             .groupBy("lot_id").agg(F.sum("amount").alias("_minus")))
    return (t.stock_lot.join(taken, t.stock_lot.id == taken.lot_id, "left")
            .withColumn("quantity", F.col("quantity") - F.coalesce("_minus", F.lit(0)))
            .select(*t.stock_lot.columns))


# Write-off ---------------------------------------------------------------------------------

def _writeoff_lots(t: Tables, as_of: datetime) -> DataFrame:
    return (t.stock_lot.filter((F.col("quantity") > 0) & writeoff_expiry("expiry_date", as_of))
            .select(F.col("id").alias("lot_id"), "product_id", "warehouse_id", "quantity"))


def deduct_writeoffs(t: Tables, accepted: DataFrame, as_of: datetime) -> DataFrame:
    """Apply accepted write-offs (request order) to every still-positive eligible lot.

    A lot of size l loses the running total D of the key's write-offs up to the first one
    that brings it to zero or below: l - min(D_total, first D_m >= l). The lookup of that
    first D_m is an overlap join of the unit interval [l-1, l) with the demand intervals.
    """
    keys = ["product_id", "warehouse_id"]
    demand = running_total(
        materialize(accepted.select("request_id", "received_at", *keys, "quantity")), keys,
        ORDER, "quantity", hour_bucket())
    totals = demand.groupBy(*keys).agg(F.max("hi").alias("_total"))
    lots = _writeoff_lots(t, as_of)
    units = lots.select(*keys, "lot_id", (F.col("quantity") - 1).alias("lo"),
                        F.col("quantity").alias("hi"))
    hits = overlap_join(units, demand.select(*keys, "request_id", "lo", "hi", F.col("hi").alias("d_hi")),
                        keys, ["lot_id"], ["d_hi"])
    taken = (lots.join(totals, keys).join(hits.select("lot_id", "d_hi"), "lot_id", "left")
             .select("lot_id", F.coalesce("d_hi", "_total").alias("_minus")))
    return (t.stock_lot.join(taken, t.stock_lot.id == taken.lot_id, "left")
            .withColumn("quantity", F.col("quantity") - F.coalesce("_minus", F.lit(0)))
            .select(*t.stock_lot.columns))


def deduct_writeoffs_fefo(t: Tables, accepted: DataFrame, as_of: datetime) -> DataFrame:
    """Apply accepted write-offs once each, to eligible lots first-expiring first."""
    keys = ["product_id", "warehouse_id"]
    demand = running_total(
        materialize(accepted.select("request_id", "received_at", *keys, "quantity")), keys,
        ORDER, "quantity", hour_bucket())
    lots = (t.stock_lot.filter((F.col("quantity") > 0) & writeoff_expiry("expiry_date", as_of))
            .select(F.col("id").alias("lot_id"), *keys, "quantity", "expiry_date"))
    expiry = F.coalesce(F.col("expiry_date"), date_lit(datetime.fromisoformat(NEVER).date()))
    lots = running_total(lots, keys, [F.col("expiry_date").asc_nulls_last(), F.col("lot_id")],
                         "quantity", expiry)
    taken = (overlap_join(demand.select(*keys, "request_id", "lo", "hi"),
                          lots.select(*keys, "lot_id", "lo", "hi"), keys, ["request_id"],
                          ["lot_id"])
             .groupBy("lot_id").agg(F.sum("amount").alias("_minus")))
    return (t.stock_lot.join(taken, t.stock_lot.id == taken.lot_id, "left")
            .withColumn("quantity", F.col("quantity") - F.coalesce("_minus", F.lit(0)))
            .select(*t.stock_lot.columns))


def stock_out(t: Tables, log: RequestLog, as_of: datetime, policy: str = "each_lot") -> ChangeSet:
    """Write-offs: validate, log, and subtract the quantity from the eligible lots.

    ``policy`` 'each_lot' (the back office's behaviour) takes the full quantity from every
    positive eligible lot; 'fefo' takes it once, first-expiring first, and conserves stock.
    """
    if policy not in ("each_lot", "fefo"):
        raise ValueError(f"unknown policy {policy!r}")
    keys = ["product_id", "warehouse_id"]
    products = t.product.select(F.col("id").alias("product_id"), F.lit(True).alias("_prod"))
    warehouses = t.warehouse.select(F.col("id").alias("warehouse_id"), F.lit(True).alias("_wh"))
    users = t.app_user.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"))
    reqs = (log.kind("stock_out").withColumnRenamed("reason", "reason_text")
            .join(products, "product_id", "left")
            .join(warehouses, "warehouse_id", "left").join(users, "user_id", "left"))
    q = F.col("quantity")
    reqs = reqs.withColumn("static_reason", first_failing([
        (is_blank_id("product_id") | is_blank_id("warehouse_id") | q.isNull() | (q <= 0),
         "missing_field"),
        (F.col("_prod").isNull(), "unknown_product"),
        (F.col("_wh").isNull(), "unknown_warehouse"),
        (F.col("_user").isNull(), "unknown_user"),
    ]))
    reqs = materialize(reqs)
    cand = reqs.filter(F.col("static_reason").isNull()).select("request_id", "received_at", *keys, "quantity")
    settled = settling.settle_writeoffs(settling.writeoff_room(cand, _writeoff_lots(t, as_of), policy))
    replayed = (settling.open_writeoffs(settled).repartition(*keys).sortWithinPartitions(*keys, *ORDER)
                .select("request_id", *keys, "quantity", "room")
                .mapInPandas(admission.replay_writeoffs, admission.WRITEOFF_REPLAY_SCHEMA))
    fits = settled.select("request_id", "accepted").join(replayed, "request_id", "left").select(
        "request_id", F.coalesce("accepted", "replayed").alias("_fits"))
    decided = reqs.join(fits, "request_id", "left")
    reason = F.coalesce(F.col("static_reason"), F.when(~F.col("_fits"), F.lit("insufficient")))
    decided = materialize(decided.withColumn("reason", reason))
    accepted = decided.filter(F.col("reason").isNull())
    logged = new_ids(accepted, t.stock_out_log, "id", "new_log_id")
    log_rows = _as_table(logged.select(
        F.col("new_log_id").alias("id"), "product_id", "quantity",
        F.coalesce(F.col("reason_text"), F.lit("")).alias("reason"),
        F.col("user_id").alias("created_by"), F.col("received_at").alias("created_at")),
        "stock_out_log")
    lots_after = (deduct_writeoffs(t, accepted, as_of) if policy == "each_lot"
                  else deduct_writeoffs_fefo(t, accepted, as_of))
    result = (decided.join(logged.select("request_id", "new_log_id"), "request_id", "left")
              .select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                      "new_log_id"))
    changed = {"stock_out_log": t.stock_out_log.unionByName(log_rows), "stock_lot": lots_after}
    return ChangeSet(result, changed, rejects_of(decided), {"stock_out_log": log_rows})


def deduct_each_lot(t: Tables, demands: DataFrame, as_of: datetime) -> DataFrame:
    """Over-deduction on a lot snapshot: every demand (product_id, shop_id, warehouse_id,
    expiry_date, quantity, rule) takes its full quantity from every lot its rule matches.

    'shop': lots of the product and shop that are unexpired, or that have the demand's own
    expiry date; 'stock_out': positive lots of the product and warehouse not expired before
    today. Returns (id, old_quantity, new_quantity) for every lot.
    """
    wo_d = (demands.filter(F.col("rule") == F.lit("stock_out"))
            .groupBy("product_id", "warehouse_id").agg(F.sum("quantity").alias("_wo")))
    lots = (_lost_to_shops(t.stock_lot, demands.filter(F.col("rule") == F.lit("shop")), as_of)
            .join(wo_d, ["product_id", "warehouse_id"], "left"))
    minus = (F.col("_lost_to_shops")
             + F.when((F.col("quantity") > 0) & writeoff_expiry("expiry_date", as_of),
                      F.coalesce("_wo", F.lit(0))).otherwise(0))
    return lots.select("id", F.col("quantity").alias("old_quantity"),
                       (F.col("quantity") - minus).cast("long").alias("new_quantity"))


def accepted_demands(t: Tables, log: RequestLog, as_of: datetime) -> DataFrame:
    """Demands of shop checkouts and write-offs that pass validation on the snapshot."""
    valid = validate_staff_orders(t, log, as_of).filter(F.col("reason").isNull())
    users = t.app_user.select(F.col("id").alias("user_id"), "shop_id")
    shop = (log.items("staff_checkout").drop("shop_id").join(valid, "request_id", "left_semi")
            .join(users, "user_id")
            .select("product_id", "shop_id", F.lit(None).cast("long").alias("warehouse_id"),
                    "expiry_date", "quantity", F.lit("shop").alias("rule")))
    wh = t.warehouse.select(F.col("id").alias("warehouse_id"), F.col("shop_id"))
    lots = _writeoff_lots(t, as_of).groupBy("product_id", "warehouse_id").agg(
        F.sum("quantity").alias("_avail"))
    products = t.product.select(F.col("id").alias("product_id"))
    users_ids = t.app_user.select(F.col("id").alias("user_id"))
    wo = (log.kind("stock_out").filter(F.col("quantity") > 0)
          .join(products, "product_id", "left_semi").join(users_ids, "user_id", "left_semi")
          .join(wh, "warehouse_id").join(lots, ["product_id", "warehouse_id"], "left")
          .filter(F.col("quantity") <= F.coalesce("_avail", F.lit(0)))
          .select("product_id", "shop_id", "warehouse_id", F.lit(None).cast("date").alias("expiry_date"),
                  "quantity", F.lit("stock_out").alias("rule")))
    return shop.unionByName(wo)


# Reference SQL (DuckDB, views named like the tables; clock 2026-06-30 12:00) ---------------

PRICE_ORDERS_SQL = """
WITH cr AS (""" + duckdb_kind_sql("checkout") + """),
cl AS (""" + duckdb_items_sql("checkout") + """),
sr AS (""" + duckdb_kind_sql("staff_checkout") + """),
sl AS (""" + duckdb_items_sql("staff_checkout") + """),
sub AS (
  SELECT cr.request_id, 'cents' AS mode,
         coalesce(sum((cl.price * cl.quantity)::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS subtotal
  FROM cr LEFT JOIN cl ON cl.request_id = cr.request_id GROUP BY cr.request_id
  UNION ALL
  SELECT sr.request_id, 'whole',
         coalesce(sum((sl.price * sl.quantity)::DECIMAL(18,2)), 0)::DECIMAL(18,2)
  FROM sr LEFT JOIN sl ON sl.request_id = sr.request_id GROUP BY sr.request_id)
SELECT request_id, subtotal, tax, (subtotal + tax)::DECIMAL(18,2) AS total_price FROM (
  SELECT request_id, subtotal,
         CASE WHEN mode = 'cents' THEN round(subtotal * 0.08, 2)
              ELSE round(subtotal * 0.08, 0) END::DECIMAL(18,2) AS tax
  FROM sub)
"""

SNAPSHOT_ORDER_LINES_SQL = """
SELECT l.request_id, l.line_no, l.product_id,
       CASE WHEN p.id IS NOT NULL THEN p.code ELSE 'N/A' END AS product_code,
       CASE WHEN p.id IS NOT NULL THEN p.name ELSE 'Unknown' END AS product_name
FROM (""" + duckdb_items_sql("checkout") + """) l LEFT JOIN product p ON p.id = l.product_id
UNION ALL
SELECT l.request_id, l.line_no, l.product_id,
       CASE WHEN p.id IS NOT NULL THEN p.code ELSE l.product_code END,
       CASE WHEN p.id IS NOT NULL THEN p.name ELSE l.product_name END
FROM (""" + duckdb_items_sql("staff_checkout") + """) l LEFT JOIN product p ON p.id = l.product_id
"""

SCREEN_ORDER_ITEMS_SQL = """
WITH r AS (""" + duckdb_kind_sql("checkout") + """),
l AS (""" + duckdb_items_sql("checkout") + """),
st AS (SELECT product_id, shop_id, warehouse_id,
              coalesce(sum(quantity) FILTER (WHERE expiry_date IS NULL
                                             OR expiry_date >= DATE '2026-07-01'), 0) AS avail0
       FROM stock_lot WHERE warehouse_id IS NOT NULL GROUP BY ALL),
hr AS (SELECT request_id,
         CASE WHEN coalesce(user_id, 0) = 0 THEN 'no_user'
              WHEN coalesce(customer_id, 0) = 0 OR coalesce(shop_id, 0) = 0
                   OR coalesce(warehouse_id, 0) = 0 OR coalesce(n_items, 0) = 0 THEN 'missing_field'
              WHEN payment_method IS NULL OR payment_method NOT IN ('tiền mặt', 'chuyển khoản')
                   THEN 'bad_payment' END AS reason
       FROM r),
ln AS (SELECT l.request_id, l.line_no,
              st.product_id IS NOT NULL AND coalesce(l.price > 0, FALSE)
              AND NOT coalesce(l.quantity > st.avail0, FALSE)
              AND coalesce(l.expiry_date >= DATE '2026-07-01', TRUE) AS ok
       FROM l LEFT JOIN st ON st.product_id = l.product_id AND st.shop_id = l.shop_id
                          AND st.warehouse_id = l.warehouse_id),
rr AS (SELECT hr.request_id,
              coalesce(hr.reason, CASE WHEN NOT coalesce(bool_or(ln.ok), FALSE)
                                       THEN 'no_valid_items' END) AS request_reason
       FROM hr LEFT JOIN ln ON ln.request_id = hr.request_id GROUP BY hr.request_id, hr.reason)
SELECT rr.request_id, ln.line_no::INTEGER AS line_no,
       coalesce(ln.ok, FALSE) AND rr.request_reason IS NULL AS kept, rr.request_reason
FROM rr LEFT JOIN ln ON rr.request_id = ln.request_id
"""

VALIDATE_STAFF_ORDERS_SQL = """
WITH r AS (""" + duckdb_kind_sql("staff_checkout") + """),
l AS (""" + duckdb_items_sql("staff_checkout") + """),
hr AS (SELECT r.request_id, u.shop_id,
         CASE WHEN coalesce(r.user_id, 0) = 0 OR coalesce(r.customer_id, 0) = 0
                   OR coalesce(r.n_items, 0) = 0 THEN 'missing_field'
              WHEN r.payment_method IS NULL OR r.payment_method NOT IN ('tiền mặt', 'chuyển khoản')
                   THEN 'bad_payment'
              WHEN u.id IS NULL OR u.shop_id IS NULL THEN 'no_shop'
              WHEN c.id IS NULL THEN 'unknown_customer' END AS reason
       FROM r LEFT JOIN app_user u ON u.id = r.user_id
       LEFT JOIN (SELECT DISTINCT id FROM shop_customer) c ON c.id = r.customer_id),
ln AS (SELECT l.request_id, l.line_no,
         CASE WHEN coalesce(l.product_id, 0) = 0 OR l.product_code IS NULL OR l.product_code = ''
                   OR l.product_name IS NULL OR l.product_name = '' OR l.quantity IS NULL
                   OR l.quantity < 1 OR l.price IS NULL OR l.price <= 0 THEN 'bad_line'
              WHEN l.expiry_date < DATE '2026-06-30' THEN 'expired'
              WHEN l.quantity > (SELECT coalesce(sum(s.quantity), 0) FROM stock_lot s
                                 WHERE s.product_id = l.product_id AND s.shop_id = hr.shop_id
                                   AND (s.expiry_date IS NULL OR s.expiry_date >= DATE '2026-07-01'
                                        OR s.expiry_date = l.expiry_date)) THEN 'insufficient'
         END AS reason
       FROM l JOIN hr ON hr.request_id = l.request_id WHERE hr.reason IS NULL),
fb AS (SELECT request_id, arg_min(reason, line_no) AS reason, min(line_no) AS line_no
       FROM ln WHERE reason IS NOT NULL GROUP BY request_id)
SELECT hr.request_id, coalesce(hr.reason, fb.reason) AS reason,
       CASE WHEN hr.reason IS NULL THEN fb.line_no END::INTEGER AS bad_line_no
FROM hr LEFT JOIN fb ON fb.request_id = hr.request_id
"""

ALLOCATE_FEFO_SQL = """
WITH l AS (SELECT * FROM (""" + duckdb_items_sql("checkout") + """) WHERE quantity > 0),
d AS (SELECT request_id, line_no, product_id, shop_id, warehouse_id, quantity,
             sum(quantity) OVER (PARTITION BY product_id, shop_id, warehouse_id
                                 ORDER BY received_at, request_id, line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
      FROM l),
s AS (SELECT id AS lot_id, product_id, shop_id, warehouse_id, quantity,
             sum(quantity) OVER (PARTITION BY product_id, shop_id, warehouse_id
                                 ORDER BY expiry_date ASC NULLS LAST, id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
      FROM stock_lot
      WHERE quantity > 0 AND warehouse_id IS NOT NULL
        AND (expiry_date IS NULL OR expiry_date >= DATE '2026-07-01')),
sup AS (SELECT product_id, shop_id, warehouse_id, max(hi) AS supply FROM s GROUP BY ALL)
SELECT d.request_id, d.line_no::INTEGER AS line_no, s.lot_id,
       (least(d.hi, s.hi) - greatest(d.hi - d.quantity, s.hi - s.quantity))::BIGINT AS quantity
FROM d JOIN s ON s.product_id = d.product_id AND s.shop_id = d.shop_id
             AND s.warehouse_id = d.warehouse_id
             AND s.hi - s.quantity < d.hi AND d.hi - d.quantity < s.hi
UNION ALL
SELECT d.request_id, d.line_no::INTEGER, NULL,
       (d.hi - greatest(d.hi - d.quantity, coalesce(sup.supply, 0)))::BIGINT
FROM d LEFT JOIN sup ON sup.product_id = d.product_id AND sup.shop_id = d.shop_id
                    AND sup.warehouse_id = d.warehouse_id
WHERE d.hi - greatest(d.hi - d.quantity, coalesce(sup.supply, 0)) > 0
"""

DEDUCT_EACH_LOT_SQL = """
WITH v AS (""" + VALIDATE_STAFF_ORDERS_SQL + """),
sl AS (SELECT l.product_id, u.shop_id, l.expiry_date, l.quantity
       FROM (""" + duckdb_items_sql("staff_checkout") + """) l
       JOIN v ON v.request_id = l.request_id AND v.reason IS NULL
       JOIN app_user u ON u.id = l.user_id),
sd AS (SELECT product_id, shop_id, sum(quantity) AS q FROM sl GROUP BY 1, 2),
se AS (SELECT product_id, shop_id, expiry_date, sum(quantity) AS q FROM sl GROUP BY 1, 2, 3),
av AS (SELECT product_id, warehouse_id, sum(quantity) AS avail FROM stock_lot
       WHERE quantity > 0 AND (expiry_date IS NULL OR expiry_date >= DATE '2026-06-30')
       GROUP BY 1, 2),
wd AS (SELECT s.product_id, s.warehouse_id, sum(s.quantity) AS q
       FROM (""" + duckdb_kind_sql("stock_out") + """) s
       JOIN warehouse w ON w.id = s.warehouse_id
       LEFT JOIN av ON av.product_id = s.product_id AND av.warehouse_id = s.warehouse_id
       WHERE s.quantity > 0 AND s.product_id IN (SELECT id FROM product)
         AND s.user_id IN (SELECT id FROM app_user) AND s.quantity <= coalesce(av.avail, 0)
       GROUP BY 1, 2)
SELECT l.id, l.quantity AS old_quantity,
       (l.quantity
        - CASE WHEN l.expiry_date IS NULL OR l.expiry_date >= DATE '2026-07-01'
               THEN coalesce(sd.q, 0) ELSE coalesce(se.q, 0) END
        - CASE WHEN l.quantity > 0 AND (l.expiry_date IS NULL OR l.expiry_date >= DATE '2026-06-30')
               THEN coalesce(wd.q, 0) ELSE 0 END)::BIGINT AS new_quantity
FROM stock_lot l
LEFT JOIN sd ON sd.product_id = l.product_id AND sd.shop_id = l.shop_id
LEFT JOIN se ON se.product_id = l.product_id AND se.shop_id = l.shop_id AND se.expiry_date = l.expiry_date
LEFT JOIN wd ON wd.product_id = l.product_id AND wd.warehouse_id = l.warehouse_id
"""

ASSIGN_ORDER_CODES_SQL = """
WITH s AS (SELECT r.request_id, r.received_at, u.shop_id
           FROM (""" + duckdb_kind_sql("staff_checkout") + """) r
           JOIN app_user u ON u.id = r.user_id WHERE u.shop_id IS NOT NULL),
n AS (SELECT shop_id, count(*) AS stored FROM shop_order GROUP BY 1)
SELECT s.request_id, s.shop_id,
       'ORD' || s.shop_id || '-' || lpad((coalesce(n.stored, 0) + row_number() OVER (
           PARTITION BY s.shop_id ORDER BY s.received_at, s.request_id))::VARCHAR, 4, '0') AS code
FROM s LEFT JOIN n ON n.shop_id = s.shop_id
UNION ALL
SELECT request_id, shop_id,
       'ORD' || lpad(((request_id * """ + str(SHORT_CODE_MULTIPLIER) + """ + """ + str(SHORT_CODE_OFFSET) + """) % 1000)::VARCHAR, 3, '0')
FROM (""" + duckdb_kind_sql("checkout") + """)
"""
