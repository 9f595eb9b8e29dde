"""Analytics over the sales history: regional revenue, customer summaries, reconciliation,
heavy hitters, distinct buyers, request latency and a demand forecast.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_lit, ts_lit
from tillbook.functions.region import CENTRAL_PROVINCES, NORTH_PROVINCES, SOUTH_PROVINCES, classify_region
from tillbook.functions.values import completed, money_sum, revenue_amount
from tillbook.sources.tables import Tables


def regional_revenue(t: Tables, basis: str = "reported") -> DataFrame:
    """Completed revenue per (region from province text, month, payment method).

    Orders are first summed per (shop, month, payment method), so the join to ``shop`` and
    the region rule see one row per group, and a second small aggregate rolls shops up.
    """
    per_shop = (t.shop_order.filter(completed())
                .groupBy("shop_id", F.trunc("created_at", "month").alias("month"),
                         "payment_method")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.sum(revenue_amount(basis)).alias("revenue")))
    shops = t.shop.select(F.col("id").alias("shop_id"),
                          classify_region("province").alias("region"))
    return (per_shop.join(shops, "shop_id")
            .groupBy("region", F.col("month").cast("date").alias("month"), "payment_method")
            .agg(F.sum("orders").cast("long").alias("orders"),
                 money_sum(F.col("revenue")).alias("revenue")))


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Region of a province name p without prefix.
REGION_OF_P_SQL = (
    "CASE WHEN p IN ({n}) THEN 'bac' WHEN p IN ({c}) THEN 'trung' "
    "WHEN p IN ({s}) THEN 'nam' ELSE 'khac' END"
).format(n=_sql_list(NORTH_PROVINCES), c=_sql_list(CENTRAL_PROVINCES),
         s=_sql_list(SOUTH_PROVINCES))

REGIONAL_REVENUE_SQL = """
WITH s AS (SELECT id, regexp_replace(regexp_replace(province, '^(Tỉnh|Thành phố|TP)\\s*', '', 'i'),
                                     '^\\s+|\\s+$', '', 'g') AS p FROM shop)
SELECT """ + REGION_OF_P_SQL + """ AS region, date_trunc('month', o.created_at)::DATE AS month,
       o.payment_method, count(*)::BIGINT AS orders,
       sum(o.total_price + o.tax)::DECIMAL(28,2) AS revenue
FROM shop_order o JOIN s ON s.id = o.shop_id
WHERE o.status = 'thành công'
GROUP BY ALL
"""


CUBE_DIMENSIONS = ["region", "shop_id", "month", "payment_method"]


def sales_cube(t: Tables) -> DataFrame:
    """Completed orders, their customers and revenue, split by every choice of four dimensions.

    ``level`` names the dimensions of a row, ``all`` for the grand total; the others are NULL.
    Orders are scanned once and summed per customer first, so that only these sums are copied
    for the sixteen levels. Orders of unknown shops have a NULL region.
    """
    per_customer = (t.shop_order.filter(completed())
                    .groupBy("shop_id", F.trunc("created_at", "month").cast("date").alias("month"),
                             "payment_method", "customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum(revenue_amount("reported")).alias("revenue")))
    regions = t.shop.select(F.col("id").alias("shop_id"), classify_region("province").alias("region"))
    split_by = [F.when(F.grouping(d) == 0, d) for d in CUBE_DIMENSIONS]
    levels = per_customer.join(regions, "shop_id", "left").cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *split_by).alias("level"), F.sum("orders").cast("long").alias("orders"),
        F.count_distinct("customer_id").alias("customers"), money_sum(F.col("revenue")).alias("revenue"))
    return levels.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"),
                         *CUBE_DIMENSIONS, "orders", "customers", "revenue")


SALES_CUBE_SQL = """
WITH s AS (SELECT id, regexp_replace(regexp_replace(province, '^(Tỉnh|Thành phố|TP)\\s*', '', 'i'),
                                     '^\\s+|\\s+$', '', 'g') AS p FROM shop),
r AS (SELECT id, """ + REGION_OF_P_SQL + """ AS region FROM s),
o AS (SELECT r.region, o.shop_id, date_trunc('month', o.created_at)::DATE AS month, o.payment_method,
             o.customer_id, o.total_price + o.tax AS amount
      FROM shop_order o LEFT JOIN r ON r.id = o.shop_id WHERE o.status = 'thành công')
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END,
                                 CASE WHEN grouping(shop_id) = 0 THEN 'shop_id' END,
                                 CASE WHEN grouping(month) = 0 THEN 'month' END,
                                 CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END), ''), 'all') AS level,
       region, shop_id, month, payment_method, count(*)::BIGINT AS orders,
       count(DISTINCT customer_id)::BIGINT AS customers, sum(amount)::DECIMAL(28,2) AS revenue
FROM o GROUP BY CUBE (region, shop_id, month, payment_method)
HAVING count(*) > 0
"""


def customer_purchase_summary(t: Tables) -> DataFrame:
    """Per customer: completed orders, spend (tax not added again), first/last, products."""
    orders = t.shop_order.filter(completed()).select(
        F.col("id").alias("order_id"), "customer_id", "total_price", "created_at")
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("spend"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    # Distinct products: deduplicate (customer, product) pairs, then count per customer.
    products = (t.order_line.select("order_id", "product_id")
                .join(orders.select("order_id", "customer_id"), "order_id")
                .select("customer_id", "product_id").distinct()
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("products")))
    customers = t.shop_customer.select(F.col("id").alias("customer_id"))
    return (customers.join(per_customer, "customer_id", "left")
            .join(products, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"),
                    "first_at", "last_at",
                    F.coalesce("products", F.lit(0)).cast("long").alias("products")))


CUSTOMER_PURCHASE_SUMMARY_SQL = """
WITH o AS (SELECT * FROM shop_order WHERE status = 'thành công'),
a AS (SELECT customer_id, count(*) AS orders, sum(total_price) AS spend,
             min(created_at) AS first_at, max(created_at) AS last_at FROM o GROUP BY 1),
p AS (SELECT o.customer_id, count(DISTINCT l.product_id) AS products
      FROM order_line l JOIN o ON o.id = l.order_id GROUP BY 1)
SELECT c.id AS customer_id, coalesce(a.orders, 0)::BIGINT AS orders,
       coalesce(a.spend, 0)::DECIMAL(28,2) AS spend, a.first_at, a.last_at,
       coalesce(p.products, 0)::BIGINT AS products
FROM shop_customer c LEFT JOIN a ON a.customer_id = c.id LEFT JOIN p ON p.customer_id = c.id
"""


def order_total_check(t: Tables) -> DataFrame:
    """Each order's stored total against the sum of its lines plus the stored tax."""
    lines = t.order_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("lines_total"))
    orders = t.shop_order.select(F.col("id").alias("order_id"), "total_price", "tax")
    joined = orders.join(lines, "order_id", "left")
    n = F.coalesce(F.col("lines"), F.lit(0))
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0)).cast("decimal(28,2)")
    expected = (lines_total + F.col("tax")).cast("decimal(28,2)")
    return joined.select(
        "order_id", n.cast("long").alias("lines"), lines_total.alias("lines_total"),
        expected.alias("expected_total"),
        ((F.abs(F.col("total_price") - expected) > F.lit(0.01)) | (n == 0)).alias("mismatch"),
        ((F.col("total_price") == 0) & (F.col("tax") == 0)).alias("zero_totals"))


ORDER_TOTAL_CHECK_SQL = """
SELECT o.id AS order_id, coalesce(l.n, 0)::BIGINT AS lines,
       coalesce(l.s, 0)::DECIMAL(28,2) AS lines_total,
       (coalesce(l.s, 0) + o.tax)::DECIMAL(28,2) AS expected_total,
       (abs(o.total_price - (coalesce(l.s, 0) + o.tax)) > 0.01 OR coalesce(l.n, 0) = 0) AS mismatch,
       (o.total_price = 0 AND o.tax = 0) AS zero_totals
FROM shop_order o LEFT JOIN (SELECT order_id, count(*) AS n, sum(total_price) AS s
                             FROM order_line GROUP BY 1) l ON l.order_id = o.id
"""


def approx_top_products(t: Tables, k: int = 20) -> DataFrame:
    """Heavy hitters: products with more than a k-th of all units sold (positive quantities,
    any status), so fewer than k of them.

    Per-product sums are added up before the shuffle and give exact units; the total is
    one row.
    """
    sold = t.order_line.filter(F.col("quantity") > 0)
    total = sold.agg(F.sum("quantity").alias("total"))
    return (sold.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("est_units"))
            .crossJoin(F.broadcast(total)).filter(F.col("est_units") * k > F.col("total")).drop("total"))


TOP_PRODUCTS_ALL_LINES_SQL = """
SELECT product_id, sum(quantity)::BIGINT AS est_units FROM order_line WHERE quantity > 0
GROUP BY product_id
HAVING sum(quantity) * 20 > (SELECT sum(quantity) FROM order_line WHERE quantity > 0)
"""


def approx_daily_buyers(t: Tables) -> DataFrame:
    """Distinct customers per (shop, day) over all orders.

    Counted exactly by a two-phase aggregate: (shop, day, customer) triples are
    deduplicated map-side, then counted per (shop, day). No group ever holds a set of ids,
    the walk-in customer collapses to one row per group early, and small groups are exact.
    """
    return (t.shop_order.select("shop_id", F.to_date("created_at").alias("day"), "customer_id")
            .distinct()
            .groupBy("shop_id", "day").agg(F.count("customer_id").cast("long").alias("est_buyers")))


DAILY_BUYERS_SQL = """
SELECT shop_id, created_at::DATE AS day, count(DISTINCT customer_id)::BIGINT AS est_buyers
FROM shop_order GROUP BY 1, 2
"""


def request_latency_report(t: Tables, late_seconds: int = 3600) -> DataFrame:
    """Per (kind, received day): requests, late ones, largest delay, redelivered ids."""
    per_request = (t.api_request
                   .groupBy("request_id", "kind", "sent_at", "received_at")
                   .agg(F.count(F.lit(1)).alias("copies")))
    delay = F.timestamp_diff("SECOND", F.col("sent_at"), F.col("received_at"))
    late = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")) > late_seconds * 1_000_000
    return (per_request.withColumn("delay", delay).withColumn("late", late)
            .groupBy("kind", F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long")
                 .alias("late_requests"),
                 F.max("delay").cast("long").alias("max_delay_seconds"),
                 F.sum(F.when(F.col("copies") > 1, 1).otherwise(0)).cast("long")
                 .alias("redelivered")))


REQUEST_LATENCY_SQL = """
WITH r AS (SELECT request_id, kind, sent_at, received_at, count(*) AS copies,
                  epoch_us(received_at) - epoch_us(sent_at) AS delay
           FROM api_request GROUP BY request_id, kind, sent_at, received_at)
SELECT kind, received_at::DATE AS day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE delay > 3600000000)::BIGINT AS late_requests,
       (max(delay) // 1000000)::BIGINT AS max_delay_seconds,
       count(*) FILTER (WHERE copies > 1)::BIGINT AS redelivered
FROM r GROUP BY 1, 2
"""


def product_demand_forecast(t: Tables, as_of: datetime, history_weeks: int = 8,
                            horizon_days: int = 14) -> DataFrame:
    """Daily units per (shop, product) for the next ``horizon_days`` days.

    Seasonal-naive by weekday: the forecast for a future date is the mean of that weekday's
    units over the last ``history_weeks`` full weeks before as_of's date (days without
    sales count as zero). Demand is every order line of a non-NULL status, positive
    quantities only. Pairs without sales in the history get no rows.
    """
    today = as_of.date()
    start = today - timedelta(days=7 * history_weeks)
    orders = (t.shop_order
              .filter(F.col("status").isNotNull()
                      & (F.col("created_at") >= ts_lit(datetime.combine(start, datetime.min.time())))
                      & (F.col("created_at") < ts_lit(datetime.combine(today, datetime.min.time()))))
              .select(F.col("id").alias("order_id"), "shop_id",
                      F.to_date("created_at").alias("day")))
    history = (t.order_line.filter(F.col("quantity") > 0).select("order_id", "product_id", "quantity")
               .join(orders, "order_id")
               .groupBy("shop_id", "product_id", F.dayofweek("day").alias("weekday"))
               .agg((F.sum("quantity") / F.lit(float(history_weeks))).alias("mean_units")))
    pairs = history.select("shop_id", "product_id").distinct()
    days = pairs.select("shop_id", "product_id",
                        F.explode(F.sequence(date_lit(today + timedelta(days=1)),
                                             date_lit(today + timedelta(days=horizon_days))))
                        .alias("forecast_date"))
    return (days.withColumn("weekday", F.dayofweek("forecast_date"))
            .join(history, ["shop_id", "product_id", "weekday"], "left")
            .select("shop_id", "product_id", "forecast_date",
                    F.coalesce("mean_units", F.lit(0.0)).alias("forecast_units")))


# Forecast of 2026-06-30 12:00 with 8 history weeks and a 14-day horizon.
DEMAND_FORECAST_SQL = """
WITH h AS (SELECT o.shop_id, l.product_id, o.created_at::DATE AS d, l.quantity
           FROM order_line l JOIN shop_order o ON o.id = l.order_id
           WHERE o.status IS NOT NULL AND l.quantity > 0
             AND o.created_at >= TIMESTAMP '2026-05-05 00:00:00'
             AND o.created_at < TIMESTAMP '2026-06-30 00:00:00'),
m AS (SELECT shop_id, product_id, dayofweek(d) AS wd, sum(quantity) / 8.0 AS mean
      FROM h GROUP BY ALL),
p AS (SELECT DISTINCT shop_id, product_id FROM h),
days AS (SELECT (DATE '2026-06-30' + to_days(i::INTEGER))::DATE AS fd FROM range(1, 15) t(i))
SELECT p.shop_id, p.product_id, days.fd AS forecast_date,
       coalesce(m.mean, 0.0)::DOUBLE AS forecast_units
FROM p CROSS JOIN days
LEFT JOIN m ON m.shop_id = p.shop_id AND m.product_id = p.product_id AND m.wd = dayofweek(days.fd)
"""
