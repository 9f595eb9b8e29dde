"""Questions across the whole sales history: who comes back, what sells together, what will
be left to throw away, and the wide sales table that further analysis starts from.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import midnight, sellable_expiry, ts_lit
from tillbook.functions.region import classify_region
from tillbook.functions.values import completed, money_sum
from tillbook.operators.analytics import REGION_OF_P_SQL
from tillbook.session import materialize
from tillbook.sources import publish
from tillbook.sources.tables import Tables

DAY_SECONDS = 86400
MART = "sales_mart"


def customer_retention(t: Tables) -> DataFrame:
    """How many customers won in a month order again in each later month, and their revenue.

    A customer's cohort is the month of the first completed order. Orders are summed per
    customer and month first, so everything after that handles a few rows per customer.
    """
    monthly = (t.shop_order.filter(completed())
               .groupBy("customer_id", F.trunc("created_at", "month").alias("month"))
               .agg(F.sum("total_price").alias("revenue"))
               .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    per_month = (monthly.groupBy("cohort", later.cast("int").alias("months_later"))
                 .agg(F.count(F.lit(1)).alias("customers"), money_sum(F.col("revenue")).alias("revenue")))
    won = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return per_month.select("cohort", "months_later", "customers",
                            (F.col("customers") / won).alias("share"), "revenue")


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', created_at)::DATE AS month, total_price
           FROM shop_order WHERE status = 'thành công'),
c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY 1),
n AS (SELECT cohort, count(*) AS won FROM c GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later,
       count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT customer_id) / any_value(won)::DOUBLE AS share, sum(total_price)::DECIMAL(28,2) AS revenue
FROM o JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY 1, 2
"""


def products_bought_together(t: Tables) -> DataFrame:
    """Pairs of products in the same completed order, and their lift over chance.

    An order's products are stored once, each counted once however many lines it has; pairs
    are then added up before they are shuffled.
    """
    orders = t.shop_order.filter(completed()).select(F.col("id").alias("order_id"))
    baskets = materialize(t.order_line.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
                          .select("order_id", "product_id").join(orders, "order_id", "left_semi").distinct())
    count = F.count(F.lit(1))
    alone = baskets.groupBy("product_id").agg(count.alias("n"))
    total = baskets.select("order_id").distinct().agg(count.alias("all_orders"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
             .filter("product_a < product_b").groupBy("product_a", "product_b").agg(count.alias("orders")))
    lift = F.col("orders") * F.col("all_orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(alone.toDF("product_a", "orders_a"), "product_a")
            .join(alone.toDF("product_b", "orders_b"), "product_b").crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_line
           WHERE quantity > 0 AND order_id IN (SELECT id FROM shop_order WHERE status = 'thành công')),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS orders,
       any_value(pa.n)::BIGINT AS orders_a, any_value(pb.n)::BIGINT AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN p pa ON pa.product_id = x.product_id JOIN p pb ON pb.product_id = y.product_id
GROUP BY 1, 2
"""


def expected_waste(t: Tables, as_of: datetime, window_days: int = 30) -> DataFrame:
    """Units of each dated, sellable lot that will be unsold when it expires.

    A shop sells a product at the average pace of the last ``window_days`` days, one lot at
    a time, earliest expiry first, ties by id; undated lots come last and so change nothing.
    By the end of an expiry date, the units sold are the least of what the pace allows and
    what was sold before plus that date's stock: a running minimum over the dates of a
    product. Lots of one date then share what is sold by it. A window thus holds a product's
    dates or one date's lots, not all lots of a popular product. Amounts are whole numbers of
    units times the seconds of the window, so only the last step rounds.
    """
    scale = window_days * DAY_SECONDS
    orders = (t.shop_order.filter(completed() & (F.col("created_at") >= ts_lit(as_of - timedelta(days=window_days)))
                                  & (F.col("created_at") < ts_lit(as_of)))
              .select(F.col("id").alias("order_id"), "shop_id"))
    pace = (t.order_line.select("order_id", "product_id", "quantity").join(orders, "order_id")
            .groupBy("shop_id", "product_id").agg(F.greatest(F.sum("quantity"), F.lit(0)).alias("pace")))
    lots = (t.stock_lot.filter((F.col("quantity") > 0) & F.col("expiry_date").isNotNull() & sellable_expiry("expiry_date", as_of))
            .select("id", "shop_id", "product_id", "expiry_date", "quantity"))

    def exact(column):
        return column.cast("decimal(38,0)")

    since_midnight = int((as_of - midnight(as_of)).total_seconds())
    seconds = F.date_diff("expiry_date", F.lit(as_of.date())).cast("long") * DAY_SECONDS - since_midnight
    by_date = Window.partitionBy("shop_id", "product_id").orderBy("expiry_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dates = (lots.groupBy("shop_id", "product_id", "expiry_date").agg(F.sum("quantity").alias("stock"))
             .join(pace, ["shop_id", "product_id"], "left")
             .withColumn("most", exact(exact(F.coalesce("pace", F.lit(0))) * seconds))
             .withColumn("stocked", exact(exact(F.sum("stock").over(so_far)) * scale))
             .withColumn("sold", exact(F.col("stocked") + F.least(exact(F.lit(0)), F.min(F.col("most") - F.col("stocked")).over(so_far))))
             .withColumn("sold_before", F.coalesce(F.lag("sold").over(by_date), exact(F.lit(0))))
             .select("shop_id", "product_id", "expiry_date", "most", "sold_before"))
    in_date = (Window.partitionBy("shop_id", "product_id", "expiry_date").orderBy("id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = exact(F.sum("quantity").over(in_date))
    sold = (F.least("most", exact(F.col("sold_before") + F.col("running") * scale))
            - F.least("most", exact(F.col("sold_before") + (F.col("running") - F.col("quantity")) * scale)))
    return (lots.withColumn("running", running).join(dates, ["shop_id", "product_id", "expiry_date"])
            .withColumn("unsold", exact(F.col("quantity") * F.lit(scale) - sold))
            .select(F.col("id").alias("lot_id"), "shop_id", "product_id", "expiry_date", "quantity",
                    (F.expr(f"(unsold * 200 + {scale}) div {2 * scale}") / F.lit(100).cast("decimal(3,0)"))
                    .cast("decimal(18,2)").alias("unsold_units")))


# Waste expected on 2026-06-30 12:00 from 30 days of sales, lot after lot.
EXPECTED_WASTE_SQL = """
WITH RECURSIVE s AS (
  SELECT o.shop_id, l.product_id, greatest(sum(l.quantity), 0) AS pace
  FROM order_line l JOIN shop_order o ON o.id = l.order_id
  WHERE o.status = 'thành công' AND o.created_at >= TIMESTAMP '2026-05-31 12:00:00'
    AND o.created_at < TIMESTAMP '2026-06-30 12:00:00' GROUP BY ALL),
lots AS (
  SELECT l.id, l.shop_id, l.product_id, l.expiry_date, l.quantity,
         coalesce(s.pace, 0) * date_diff('second', TIMESTAMP '2026-06-30 12:00:00', l.expiry_date::TIMESTAMP)::HUGEINT AS most,
         row_number() OVER (PARTITION BY l.shop_id, l.product_id ORDER BY l.expiry_date, l.id) AS n
  FROM stock_lot l LEFT JOIN s ON s.shop_id = l.shop_id AND s.product_id = l.product_id
  WHERE l.quantity > 0 AND l.expiry_date >= TIMESTAMP '2026-06-30 12:00:00'),
walk AS (
  SELECT lots.*, 0::HUGEINT AS before, least(most, quantity::HUGEINT * 2592000) AS after FROM lots WHERE n = 1
  UNION ALL
  SELECT l.*, w.after, least(l.most, w.after + l.quantity::HUGEINT * 2592000)
  FROM walk w JOIN lots l ON l.shop_id = w.shop_id AND l.product_id = w.product_id AND l.n = w.n + 1)
SELECT id AS lot_id, shop_id, product_id, expiry_date, quantity,
       (((quantity * 2592000 - after + before) * 200 + 2592000) // 5184000 / 100)::DECIMAL(18,2) AS unsold_units
FROM walk
"""


def sales_mart(t: Tables) -> DataFrame:
    """One wide row per order line: its order, shop with region, customer, seller and product.

    Every line stays exactly once; what its ids do not lead to is NULL, and a line without an
    order is not completed.
    """
    def named(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.select(F.col("id").alias(key), F.col("name").alias(name))

    shops = t.shop.select(F.col("id").alias("shop_id"), F.col("name").alias("shop_name"),
                          classify_region("province").alias("region"))
    orders = (t.shop_order.select(F.col("id").alias("order_id"), F.col("created_at").alias("sold_at"),
                                  completed().alias("completed"), "shop_id", "customer_id",
                                  F.col("created_by").alias("seller_id"))
              .join(shops, "shop_id", "left")
              .join(named(t.shop_customer, "customer_id", "customer_name"), "customer_id", "left")
              .join(named(t.app_user, "seller_id", "seller_name"), "seller_id", "left"))
    return (t.order_line.select(F.col("id").alias("line_id"), "order_id", "product_id", "product_name", "quantity",
                                F.col("total_price").alias("line_total"))
            .join(orders, "order_id", "left")
            .join(named(t.product, "product_id", "current_name"), "product_id", "left")
            .select("line_id", "order_id", "sold_at", F.coalesce("completed", F.lit(False)).alias("completed"),
                    "shop_id", "shop_name", "region", "customer_id", "customer_name", "seller_name",
                    "product_id", "product_name", "current_name", "quantity", "line_total"))


SALES_MART_SQL = """
WITH s AS (SELECT id, name, regexp_replace(regexp_replace(province, '^(Tỉnh|Thành phố|TP)\\s*', '', 'i'),
                                           '^\\s+|\\s+$', '', 'g') AS p FROM shop)
SELECT l.id AS line_id, l.order_id, o.created_at AS sold_at, coalesce(o.status = 'thành công', false) AS completed,
       o.shop_id, s.name AS shop_name, CASE WHEN s.id IS NOT NULL THEN """ + REGION_OF_P_SQL + """ END AS region,
       o.customer_id, c.name AS customer_name, u.name AS seller_name,
       l.product_id, l.product_name, p.name AS current_name, l.quantity, l.total_price AS line_total
FROM order_line l LEFT JOIN shop_order o ON o.id = l.order_id LEFT JOIN s ON s.id = o.shop_id
LEFT JOIN shop_customer c ON c.id = o.customer_id LEFT JOIN app_user u ON u.id = o.created_by
LEFT JOIN product p ON p.id = l.product_id
"""


def publish_sales_mart(spark: SparkSession, mart: DataFrame, root: str) -> DataFrame:
    """Store the sales table under ``root`` in one folder per day sold, and read it back.

    A filter on ``sold_on`` reads that day alone. Every run publishes a whole new version,
    which readers see instead of the one before, so rows never double. Busy days are split
    over several files, quiet ones go into one.
    """
    by_day = mart.withColumn("sold_on", F.to_date("sold_at")).hint("rebalance", "sold_on")
    version = publish.write_tables(spark, root, {MART: by_day}, partition_by={MART: ["sold_on"]})
    return publish.read_published(spark, root, version)[MART]
