"""Sales reports over orders and order lines.

Revenue is ``total_price + tax`` of completed orders (the stored total already includes the
tax, and the dashboards add it again); ``basis`` selects 'gross' or 'net' instead. Every
report aggregates before it joins dimension tables, so joins see one row per group, and
date presets become plain timestamp ranges that reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import in_range, ts_lit
from tillbook.functions.values import completed, money_sum, money_sum0, revenue_amount
from tillbook.sources.tables import Tables


def _completed_orders(t: Tables, range_name: str | None, as_of: datetime,
                      open_today: bool = False) -> DataFrame:
    return t.shop_order.filter(completed() & in_range("created_at", range_name, as_of, open_today))


def _completed_lines(t: Tables, range_name: str | None, as_of: datetime) -> DataFrame:
    """Lines of completed orders in range, with the order's creator; today is open-ended."""
    orders = _completed_orders(t, range_name, as_of, open_today=True).select(
        F.col("id").alias("order_id"), F.col("created_by").alias("staff_id"))
    return t.order_line.select("order_id", "product_id", "product_name", "quantity",
                               "total_price").join(orders, "order_id")


def sales_overview(t: Tables, basis: str = "reported") -> DataFrame:
    """One row: all orders, completed revenue, customers, units on all lines; zeros if empty."""
    orders = t.shop_order.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum0(F.when(completed(), revenue_amount(basis))).alias("total_revenue"))
    customers = t.shop_customer.agg(F.count(F.lit(1)).alias("total_customers"))
    items = t.order_line.agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_items_sold"))
    return orders.crossJoin(customers).crossJoin(items).select(
        "total_orders", "total_revenue", "total_customers", "total_items_sold")


SALES_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM shop_order)::BIGINT AS total_orders,
       (SELECT coalesce(sum(total_price + tax), 0) FROM shop_order
         WHERE status = 'thành công')::DECIMAL(28,2) AS total_revenue,
       (SELECT count(*) FROM shop_customer)::BIGINT AS total_customers,
       (SELECT coalesce(sum(quantity), 0) FROM order_line)::BIGINT AS total_items_sold
"""


def daily_revenue(t: Tables, range_name: str | None, as_of: datetime,
                  basis: str = "reported") -> DataFrame:
    """Completed revenue per calendar day, ascending; days without sales are absent."""
    return (_completed_orders(t, range_name, as_of)
            .groupBy(F.to_date("created_at").alias("date"))
            .agg(money_sum(revenue_amount(basis)).alias("revenue"))
            .orderBy("date"))


COMPLETED_REVENUE_PER_DAY_SQL = """
SELECT created_at::DATE AS date, sum(total_price + tax)::DECIMAL(28,2) AS revenue
FROM shop_order WHERE status = 'thành công'
GROUP BY 1
"""


def monthly_revenue(t: Tables, as_of: datetime, basis: str = "reported") -> DataFrame:
    """Completed revenue per month number of as_of's calendar year (all of it)."""
    start = datetime(as_of.year, 1, 1)
    end = datetime(as_of.year + 1, 1, 1)
    return (t.shop_order
            .filter(completed() & (F.col("created_at") >= ts_lit(start))
                    & (F.col("created_at") < ts_lit(end)))
            .groupBy(F.month("created_at").alias("month"))
            .agg(money_sum(revenue_amount(basis)).alias("revenue"))
            .orderBy("month"))


COMPLETED_REVENUE_PER_MONTH_SQL = """
SELECT month(created_at)::INTEGER AS month, sum(total_price + tax)::DECIMAL(28,2) AS revenue
FROM shop_order
WHERE status = 'thành công' AND year(created_at) = 2026
GROUP BY 1
"""


def top_products(t: Tables, range_name: str | None, as_of: datetime, k: int = 5) -> DataFrame:
    """k products with most units in completed orders, current name and code, ties by id."""
    sold = (_completed_lines(t, range_name, as_of)
            .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_sold")))
    products = t.product.select("id", "name", "code")
    return (sold.join(products, sold.product_id == products.id)
            .select("id", "name", "code", "total_sold")
            .orderBy(F.col("total_sold").desc(), F.col("id").asc())
            .limit(k))


TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT p.id, p.name, p.code, sum(l.quantity)::BIGINT AS total_sold
FROM order_line l JOIN shop_order o ON l.order_id = o.id JOIN product p ON p.id = l.product_id
WHERE o.status = 'thành công'
GROUP BY p.id, p.name, p.code
ORDER BY total_sold DESC, p.id
LIMIT 5
"""


def order_status_counts(t: Tables, range_name: str | None, as_of: datetime) -> DataFrame:
    """Orders per status (NULL is its own group), any status, within a preset."""
    return (t.shop_order.filter(in_range("created_at", range_name, as_of))
            .groupBy("status").agg(F.count(F.lit(1)).alias("count")))


ORDERS_PER_STATUS_SQL = """
SELECT status, count(*)::BIGINT AS count FROM shop_order GROUP BY status
"""


def revenue_by_staff(t: Tables, range_name: str | None, as_of: datetime,
                     viewer_id: int | None = None, basis: str = "reported") -> DataFrame:
    """Completed revenue per order creator (any role), descending; flags the viewer."""
    per_creator = (_completed_orders(t, range_name, as_of)
                   .groupBy(F.col("created_by").alias("id"))
                   .agg(money_sum(revenue_amount(basis)).alias("revenue")))
    flag = (F.col("id") == F.lit(viewer_id)) if viewer_id is not None else F.lit(False)
    return (per_creator.join(t.app_user.select("id", "name"), "id")
            .select("id", "name", "revenue",
                    F.when(flag, F.lit(1)).otherwise(F.lit(0)).alias("isCurrentUser"))
            .orderBy(F.col("revenue").desc(), F.col("id")))


REVENUE_PER_CREATOR_SQL = """
SELECT u.id, u.name, sum(o.total_price + o.tax)::DECIMAL(28,2) AS revenue,
       0::INTEGER AS "isCurrentUser"
FROM shop_order o JOIN app_user u ON u.id = o.created_by
WHERE o.status = 'thành công'
GROUP BY u.id, u.name
"""


def revenue_by_shop(t: Tables, range_name: str | None, as_of: datetime,
                    basis: str = "reported") -> DataFrame:
    """Completed revenue per shop with sales, descending."""
    per_shop = (_completed_orders(t, range_name, as_of)
                .groupBy(F.col("shop_id").alias("id"))
                .agg(money_sum(revenue_amount(basis)).alias("revenue")))
    return (per_shop.join(t.shop.select("id", "name"), "id")
            .select("id", "name", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("id")))


REVENUE_PER_SHOP_SQL = """
SELECT s.id, s.name, sum(o.total_price + o.tax)::DECIMAL(28,2) AS revenue
FROM shop_order o JOIN shop s ON s.id = o.shop_id
WHERE o.status = 'thành công'
GROUP BY s.id, s.name
"""


def today_revenue_by_staff(t: Tables, as_of: datetime) -> DataFrame:
    """Today's completed sales per creator, counting total_price only (no tax added)."""
    per_creator = (_completed_orders(t, "today", as_of)
                   .groupBy(F.col("created_by").alias("id"))
                   .agg(money_sum(revenue_amount("gross")).alias("revenue")))
    return (per_creator.join(t.app_user.select("id", "name"), "id")
            .select("id", "name", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("id")))


TODAY_GROSS_SALES_PER_CREATOR_SQL = """
SELECT u.id, u.name, sum(o.total_price)::DECIMAL(28,2) AS revenue
FROM shop_order o JOIN app_user u ON u.id = o.created_by
WHERE o.status = 'thành công' AND o.created_at::DATE = DATE '2026-06-30'
GROUP BY u.id, u.name
"""


def _staff_base(t: Tables, staff_id: int | None) -> DataFrame:
    users = t.app_user.select(F.col("id").alias("staff_id"))
    if staff_id is None:
        return users
    return t.spark.range(1).select(F.lit(staff_id).cast("long").alias("staff_id"))


def staff_units_sold(t: Tables, range_name: str | None, as_of: datetime,
                     staff_id: int | None = None) -> DataFrame:
    """Units in each user's completed orders (open-ended today).

    0 without sales, and for a ``staff_id`` that is no user, whatever orders carry it.
    """
    sold = (_completed_lines(t, range_name, as_of)
            .groupBy("staff_id").agg(F.sum("quantity").alias("sold")))
    if staff_id is not None:
        sold = sold.join(t.app_user.select(F.col("id").alias("staff_id")), "staff_id", "left_semi")
    return (_staff_base(t, staff_id).join(sold, "staff_id", "left")
            .select("staff_id", F.coalesce("sold", F.lit(0)).cast("long").alias("soldProducts")))


UNITS_SOLD_PER_USER_SQL = """
SELECT u.id AS staff_id, coalesce(s.sold, 0)::BIGINT AS "soldProducts"
FROM app_user u LEFT JOIN (
  SELECT o.created_by, sum(l.quantity) AS sold
  FROM order_line l JOIN shop_order o ON l.order_id = o.id
  WHERE o.status = 'thành công' GROUP BY o.created_by) s ON s.created_by = u.id
"""


def staff_shop_revenue(t: Tables, range_name: str | None, as_of: datetime,
                       staff_id: int | None = None, basis: str = "reported") -> DataFrame:
    """Each user's shop and that whole shop's completed revenue; 0 without sales or shop."""
    per_shop = (_completed_orders(t, range_name, as_of)
                .groupBy("shop_id").agg(money_sum(revenue_amount(basis)).alias("revenue")))
    users = t.app_user.select(F.col("id").alias("staff_id"), "shop_id")
    if staff_id is not None:
        users = users.filter(F.col("staff_id") == F.lit(staff_id))
    return (users.join(per_shop, "shop_id", "left")
            .select("staff_id", "shop_id",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")))


SHOP_REVENUE_PER_USER_SQL = """
SELECT u.id AS staff_id, u.shop_id, coalesce(r.revenue, 0)::DECIMAL(28,2) AS revenue
FROM app_user u LEFT JOIN (
  SELECT shop_id, sum(total_price + tax) AS revenue FROM shop_order
  WHERE status = 'thành công' GROUP BY shop_id) r ON r.shop_id = u.shop_id
"""


def staff_top_products(t: Tables, range_name: str | None, as_of: datetime, k: int = 10,
                       staff_id: int | None = None) -> DataFrame:
    """Each creator's k best sellers by units, grouped on the name stored on the line.

    The per-staff limit is a ``row_number() <= k`` filter, which Spark turns into a
    WindowGroupLimit that trims each partition before the shuffle, so a busy user's groups
    never pile up in one task.
    """
    lines = _completed_lines(t, range_name, as_of)
    if staff_id is not None:
        lines = lines.filter(F.col("staff_id") == F.lit(staff_id))
    groups = (lines.groupBy("staff_id", "product_id", "product_name")
              .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                   money_sum(F.col("total_price")).alias("total_revenue")))
    rank = Window.partitionBy("staff_id").orderBy(
        F.col("total_quantity").desc(), F.col("product_id"), F.col("product_name"))
    return (groups.withColumn("_rn", F.row_number().over(rank))
            .filter(F.col("_rn") <= k).drop("_rn")
            .select("staff_id", "product_id", "product_name", "total_quantity",
                    "total_revenue"))


TOP_PRODUCTS_PER_CREATOR_SQL = """
SELECT staff_id, product_id, product_name, total_quantity, total_revenue FROM (
  SELECT o.created_by AS staff_id, l.product_id, l.product_name,
         sum(l.quantity)::BIGINT AS total_quantity,
         sum(l.total_price)::DECIMAL(28,2) AS total_revenue,
         row_number() OVER (PARTITION BY o.created_by
                            ORDER BY sum(l.quantity) DESC, l.product_id,
                                     l.product_name) AS rn
  FROM order_line l JOIN shop_order o ON l.order_id = o.id
  WHERE o.status = 'thành công'
  GROUP BY o.created_by, l.product_id, l.product_name)
WHERE rn <= 10
"""


def staff_recent_orders(t: Tables, range_name: str | None, as_of: datetime, k: int = 10,
                        staff_id: int | None = None) -> DataFrame:
    """Each creator's k latest completed orders with the customer's name."""
    orders = _completed_orders(t, range_name, as_of, open_today=True)
    if staff_id is not None:
        orders = orders.filter(F.col("created_by") == F.lit(staff_id))
    rank = Window.partitionBy("created_by").orderBy(F.col("created_at").desc(), F.col("id"))
    latest = (orders.select("id", "code", "customer_id", "total_price", "created_at",
                            "created_by")
              .withColumn("_rn", F.row_number().over(rank)).filter(F.col("_rn") <= k))
    customers = t.shop_customer.select(F.col("id").alias("customer_id"),
                                       F.col("name").alias("customer_name"))
    return (latest.join(customers, "customer_id", "left")
            .select(F.col("created_by").alias("staff_id"), "id", "code", "customer_name",
                    "total_price", "created_at"))


RECENT_ORDERS_PER_CREATOR_SQL = """
SELECT o.created_by AS staff_id, o.id, o.code, c.name AS customer_name, o.total_price,
       o.created_at
FROM (SELECT *, row_number() OVER (PARTITION BY created_by ORDER BY created_at DESC, id) rn
      FROM shop_order WHERE status = 'thành công') o
LEFT JOIN shop_customer c ON c.id = o.customer_id
WHERE o.rn <= 10
"""
