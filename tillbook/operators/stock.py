"""Stock views: sellable lots, listings, availability and expiry exposure.

Lots are the fact table; product, category, warehouse, image and shop are dimensions joined
by the lot's own keys (inner joins drop lots with a NULL or unknown key). Aggregations run on
lots before any dimension join, and nested image lists are built once per product.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_lit, sellable_expiry, ts_lit, writeoff_expiry
from tillbook.functions.fanout import for_each_user
from tillbook.functions.intervals import overlap_join, running_total
from tillbook.functions.values import completed
from tillbook.session import materialize
from tillbook.sources.tables import Tables

IMAGE_LIST_TYPE = "array<struct<id:bigint,url:string>>"


def product_image_lists(t: Tables) -> DataFrame:
    """(product_id, images): each product's images as (id, url), ascending id.

    One partial + final aggregate keyed by product; a product's image list is small.
    """
    return (t.product_image
            .groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("id"), F.col("url"))))
                 .cast(IMAGE_LIST_TYPE).alias("images")))


def with_images(df: DataFrame, t: Tables, key: str = "product_id") -> DataFrame:
    """Left-join image lists on ``key``; products without images get an empty list."""
    images = product_image_lists(t).withColumnRenamed("product_id", key)
    return (df.join(images, key, "left")
            .withColumn("images", F.coalesce(F.col("images"), F.array().cast(IMAGE_LIST_TYPE))))


def first_images(t: Tables) -> DataFrame:
    """(product_id, image_id, url) of each product's lowest-id image.

    The minimum of the struct (id, url is NULL, url) keeps the choice deterministic even if
    an id were stored twice: lowest id, then a filled url, then the smallest url.
    """
    first = F.min(F.struct(F.col("id"), F.col("url").isNull().alias("no_url"), F.col("url")))
    return (t.product_image.groupBy("product_id").agg(first.alias("_first"))
            .select("product_id", F.col("_first.id").alias("image_id"),
                    F.col("_first.url").alias("url")))


def sellable_lots(t: Tables, as_of: datetime, shop_id: int | None = None,
                  warehouse_id: int | None = None) -> DataFrame:
    """Positive, unexpired lots in a warehouse, with product, category and all images."""
    lots = t.stock_lot.filter((F.col("quantity") > 0) & F.col("warehouse_id").isNotNull()
                              & sellable_expiry("expiry_date", as_of))
    if shop_id is not None:
        lots = lots.filter(F.col("shop_id") == F.lit(shop_id))
    if warehouse_id is not None:
        lots = lots.filter(F.col("warehouse_id") == F.lit(warehouse_id))
    products = t.product.select(F.col("id").alias("product_id"), "code", "name", "price",
                                "sale_price", "weight", "unit")
    categories = t.category.select(F.col("id").alias("category_id"),
                                   F.col("name").alias("category_name"))
    joined = (lots.select(F.col("id").alias("lot_id"), "shop_id", "warehouse_id", "product_id",
                          "expiry_date", "quantity", "category_id")
              .join(products, "product_id").join(categories, "category_id"))
    return with_images(joined, t).select(
        "lot_id", "shop_id", "warehouse_id", "product_id", "code", "name", "price",
        "sale_price", "weight", "unit", "expiry_date", "quantity", "category_id",
        "category_name", "images")


_IMAGES_SQL = """
  LEFT JOIN (SELECT product_id, list(struct_pack(id := id, url := url) ORDER BY id) AS images
             FROM product_image GROUP BY product_id) im ON im.product_id = {alias}
"""

SELLABLE_LOTS_SQL = """
SELECT l.id AS lot_id, l.shop_id, l.warehouse_id, l.product_id, p.code, p.name, p.price,
       p.sale_price, p.weight, p.unit, l.expiry_date, l.quantity, l.category_id,
       c.name AS category_name, coalesce(im.images, []) AS images
FROM stock_lot l JOIN product p ON p.id = l.product_id JOIN category c ON c.id = l.category_id
""" + _IMAGES_SQL.format(alias="l.product_id") + """
WHERE l.quantity > 0 AND l.warehouse_id IS NOT NULL
  AND (l.expiry_date IS NULL OR l.expiry_date >= DATE '2026-07-01')
"""


def category_lots(t: Tables, shop_id: int | None = None, warehouse_id: int | None = None,
                  category_id: int | None = None) -> DataFrame:
    """Positive lots, expired included, with product and category."""
    lots = t.stock_lot.filter(F.col("quantity") > 0)
    for col, value in (("shop_id", shop_id), ("warehouse_id", warehouse_id),
                       ("category_id", category_id)):
        if value is not None:
            lots = lots.filter(F.col(col) == F.lit(value))
    products = t.product.select(F.col("id").alias("product_id"), "code", "name", "price")
    categories = t.category.select(F.col("id").alias("category_id"),
                                   F.col("name").alias("category_name"))
    return (lots.select(F.col("id").alias("lot_id"), "product_id", "quantity", "category_id",
                        "warehouse_id", "shop_id", "expiry_date")
            .join(products, "product_id").join(categories, "category_id")
            .select("lot_id", F.col("product_id").alias("id"), "code", "name", "price",
                    "quantity", "category_id", "warehouse_id", "shop_id", "category_name",
                    "expiry_date"))


CATEGORY_LOTS_SQL = """
SELECT l.id AS lot_id, p.id, p.code, p.name, p.price, l.quantity, l.category_id,
       l.warehouse_id, l.shop_id, c.name AS category_name, l.expiry_date
FROM stock_lot l JOIN product p ON p.id = l.product_id JOIN category c ON c.id = l.category_id
WHERE l.quantity > 0
"""


def staff_sellable_stock(t: Tables, as_of: datetime, staff_id: int | None = None) -> DataFrame:
    """Per user, the shop's positive unexpired stock by product, expiry and category.

    Newest products first, then by expiry date. Lots are summed per (shop, product, expiry,
    category) first; products and images are joined to those sums, and users come last.
    """
    lots = t.stock_lot.filter((F.col("quantity") > 0) & sellable_expiry("expiry_date", as_of))
    sums = (lots.groupBy("shop_id", "product_id", "expiry_date", "category_id")
            .agg(F.sum("quantity").cast("long").alias("quantity")))
    products = t.product.select(F.col("id").alias("product_id"), "name", "price", "sale_price",
                                "code", "weight", "unit", "created_at")
    stock = with_images(sums.join(products, "product_id"), t)
    order = [F.col("created_at").desc(), F.col("expiry_date").asc_nulls_first(), F.col("product_id"),
             F.col("category_id").asc_nulls_first()]
    return for_each_user(t, stock, order, staff_id).select(
        "staff_id", "product_id", "name", "price", "sale_price", "code", "weight", "unit",
        "created_at", "quantity", "expiry_date", "category_id", "images")


STAFF_SELLABLE_STOCK_SQL = """
SELECT u.id AS staff_id, s.product_id, p.name, p.price, p.sale_price, p.code, p.weight, p.unit,
       p.created_at, s.quantity, s.expiry_date, s.category_id,
       coalesce(im.images, []) AS images
FROM app_user u
JOIN (SELECT shop_id, product_id, expiry_date, category_id, sum(quantity)::BIGINT AS quantity
      FROM stock_lot
      WHERE quantity > 0 AND (expiry_date IS NULL OR expiry_date >= DATE '2026-07-01')
      GROUP BY ALL) s ON s.shop_id = u.shop_id
JOIN product p ON p.id = s.product_id
""" + _IMAGES_SQL.format(alias="s.product_id")


def _listing(t: Tables, with_shop: bool = False) -> DataFrame:
    """Lots star-joined to product, category, warehouse and image (and shop)."""
    products = t.product.select(F.col("id").alias("product_id"),
                                F.col("name").alias("product_name"),
                                F.col("code").alias("product_code"))
    categories = t.category.select(F.col("id").alias("category_id"),
                                   F.col("name").alias("category_name"))
    warehouses = t.warehouse.select(F.col("id").alias("warehouse_id"),
                                    F.col("name").alias("warehouse_name"))
    images = t.product_image.select(F.col("id").alias("image_id"),
                                    F.col("url").alias("image_url"))
    out = (t.stock_lot.join(products, "product_id").join(categories, "category_id")
           .join(warehouses, "warehouse_id").join(images, "image_id"))
    if with_shop:
        shops = t.shop.select(F.col("id").alias("shop_id"), F.col("name").alias("shop_name"))
        out = out.join(shops, "shop_id")
    return out


_LISTING_COLS = ("product_name", "product_code", "category_name", "warehouse_name",
                 "image_url", "quantity")

_LISTING_SQL = """
FROM stock_lot l JOIN product p ON p.id = l.product_id JOIN category c ON c.id = l.category_id
JOIN warehouse w ON w.id = l.warehouse_id JOIN product_image i ON i.id = l.image_id
"""


def stock_listing(t: Tables) -> DataFrame:
    """Every fully keyed lot with all names, shop included, newest first."""
    return (_listing(t, with_shop=True)
            .select("id", *_LISTING_COLS, "shop_name", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id")))


STOCK_LISTING_SQL = """
SELECT l.id, p.name AS product_name, p.code AS product_code, c.name AS category_name,
       w.name AS warehouse_name, i.url AS image_url, l.quantity, s.name AS shop_name,
       l.created_at
""" + _LISTING_SQL + " JOIN shop s ON s.id = l.shop_id"


def staff_stock_listing(t: Tables, staff_id: int | None = None) -> DataFrame:
    """Per user with a shop, the fully keyed lots of that shop, newest first."""
    return (for_each_user(t, _listing(t), [F.col("created_at").desc(), F.col("id")], staff_id)
            .select("staff_id", "id", *_LISTING_COLS, "created_at"))


STAFF_STOCK_LISTING_SQL = """
SELECT u.id AS staff_id, l.id, p.name AS product_name, p.code AS product_code,
       c.name AS category_name, w.name AS warehouse_name, i.url AS image_url, l.quantity,
       l.created_at
""" + _LISTING_SQL + " JOIN app_user u ON u.shop_id = l.shop_id"


def warehouse_stock_listing(t: Tables, warehouse_id: int | None = None) -> DataFrame:
    """Fully keyed lots per warehouse, newest first."""
    out = _listing(t)
    if warehouse_id is not None:
        out = out.filter(F.col("warehouse_id") == F.lit(warehouse_id))
    return (out.select("warehouse_id", "id", *_LISTING_COLS, "created_at")
            .orderBy(F.col("warehouse_id"), F.col("created_at").desc(), F.col("id")))


WAREHOUSE_STOCK_LISTING_SQL = """
SELECT l.warehouse_id, l.id, p.name AS product_name, p.code AS product_code,
       c.name AS category_name, w.name AS warehouse_name, i.url AS image_url, l.quantity,
       l.created_at
""" + _LISTING_SQL


def shop_stock_listing(t: Tables, shop_id: int | None = None) -> DataFrame:
    """Fully keyed lots per shop by warehouse, category and product name, with updated_at."""
    out = _listing(t)
    if shop_id is not None:
        out = out.filter(F.col("shop_id") == F.lit(shop_id))
    return (out.select("shop_id", "id", *_LISTING_COLS, "updated_at")
            .orderBy("shop_id", "warehouse_name", "category_name", "product_name", "id"))


SHOP_STOCK_LISTING_SQL = """
SELECT l.shop_id, l.id, p.name AS product_name, p.code AS product_code,
       c.name AS category_name, w.name AS warehouse_name, i.url AS image_url, l.quantity,
       l.updated_at
""" + _LISTING_SQL


def priced_lots(t: Tables, shop_id: int | None = None,
                warehouse_id: int | None = None) -> DataFrame:
    """Every lot with the product's list price and its category name."""
    lots = t.stock_lot
    if shop_id is not None:
        lots = lots.filter(F.col("shop_id") == F.lit(shop_id))
    if warehouse_id is not None:
        lots = lots.filter(F.col("warehouse_id") == F.lit(warehouse_id))
    products = t.product.select(F.col("id").alias("product_id"), "name", "price")
    categories = t.category.select(F.col("id").alias("category_id"),
                                   F.col("name").alias("category_name"))
    return (lots.select("id", "product_id", "quantity", "category_id", "warehouse_id", "shop_id")
            .join(products, "product_id").join(categories, "category_id")
            .select("id", "product_id", "name", "price", "quantity", "category_id",
                    "warehouse_id", "shop_id", "category_name"))


PRICED_LOTS_SQL = """
SELECT l.id, l.product_id, p.name, p.price, l.quantity, l.category_id, l.warehouse_id,
       l.shop_id, c.name AS category_name
FROM stock_lot l JOIN product p ON p.id = l.product_id JOIN category c ON c.id = l.category_id
"""


def stock_by_product(t: Tables, warehouse_id: int | None = None) -> DataFrame:
    """Units per (warehouse, product, image url) with sorted distinct category names."""
    out = _listing(t)
    if warehouse_id is not None:
        out = out.filter(F.col("warehouse_id") == F.lit(warehouse_id))
    return (out.groupBy("warehouse_id", "product_id", "image_url")
            .agg(F.first("product_name").alias("product_name"),
                 F.first("product_code").alias("product_code"),
                 F.first("warehouse_name").alias("warehouse_name"),
                 F.array_join(F.array_sort(F.collect_set("category_name")), ", ")
                 .alias("category_names"),
                 F.sum("quantity").cast("long").alias("total_quantity"))
            .select("warehouse_id", "product_id", "product_name", "product_code",
                    "warehouse_name", "image_url", "category_names", "total_quantity")
            .orderBy("product_name", "warehouse_id", "product_id", "image_url"))


STOCK_BY_PRODUCT_SQL = """
SELECT l.warehouse_id, l.product_id, any_value(p.name) AS product_name,
       any_value(p.code) AS product_code, any_value(w.name) AS warehouse_name,
       i.url AS image_url, string_agg(DISTINCT c.name, ', ' ORDER BY c.name) AS category_names,
       sum(l.quantity)::BIGINT AS total_quantity
""" + _LISTING_SQL + " GROUP BY l.warehouse_id, l.product_id, i.url"


def parse_id_list(text: str) -> list[int]:
    """Whole, non-zero numbers of a comma-separated list; other items are dropped."""
    ids = []
    for item in (text or "").split(","):
        item = item.strip()
        if re.fullmatch(r"[+-]?[0-9]+", item) and int(item) != 0:
            ids.append(int(item))
    return sorted(set(ids))


def current_quantities(t: Tables, product_ids: str | Iterable[int] | DataFrame,
                       warehouse_id: int | None = None) -> DataFrame:
    """Raw units per (warehouse, listed product); lots without warehouse are not counted."""
    lots = t.stock_lot.filter(F.col("warehouse_id").isNotNull())
    if warehouse_id is not None:
        lots = lots.filter(F.col("warehouse_id") == F.lit(warehouse_id))
    if isinstance(product_ids, DataFrame):
        wanted = product_ids.select(F.col(product_ids.columns[0]).cast("long")
                                    .alias("product_id")).distinct()
        lots = lots.join(wanted, "product_id", "left_semi")
    else:
        ids = parse_id_list(product_ids) if isinstance(product_ids, str) else list(product_ids)
        lots = lots.filter(F.col("product_id").isin(ids))
    return (lots.groupBy("warehouse_id", "product_id")
            .agg(F.sum("quantity").cast("long").alias("total")))


def current_quantities_map(quantities: DataFrame) -> DataFrame:
    """The same totals as one map product_id -> total per warehouse."""
    return quantities.groupBy("warehouse_id").agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", "total"))).alias("totals"))


# Product ids a stock check asks for, as typed into the request (odd items included).
SAMPLE_PRODUCT_ID_TEXT = "1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 0, abc, 4.5, , 377"

CURRENT_QUANTITIES_SQL = """
SELECT warehouse_id, product_id, sum(quantity)::BIGINT AS total FROM stock_lot
WHERE warehouse_id IS NOT NULL AND product_id IN (1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377)
GROUP BY ALL
"""


def available_stock(t: Tables, as_of: datetime) -> DataFrame:
    """Units a checkout or write-off may draw on, under the three availability rules.

    'warehouse': per (product, shop, warehouse), unexpired lots (negatives count).
    'shop': per (product, shop), the same lots, warehouse or not.
    'stock_out': per (product, warehouse) with the warehouse's shop, positive lots not
    expired before today.
    """
    sellable = t.stock_lot.filter(sellable_expiry("expiry_date", as_of))
    per_warehouse = (sellable.filter(F.col("warehouse_id").isNotNull())
                     .groupBy("product_id", "shop_id", "warehouse_id")
                     .agg(F.sum("quantity").cast("long").alias("available"))
                     .select(F.lit("warehouse").alias("rule"), "product_id", "shop_id",
                             "warehouse_id", "available"))
    per_shop = (sellable.groupBy("product_id", "shop_id")
                .agg(F.sum("quantity").cast("long").alias("available"))
                .select(F.lit("shop").alias("rule"), "product_id", "shop_id",
                        F.lit(None).cast("long").alias("warehouse_id"), "available"))
    warehouses = t.warehouse.select(F.col("id").alias("warehouse_id"),
                                    F.col("shop_id").alias("wh_shop_id"))
    writeoff = (t.stock_lot.filter((F.col("quantity") > 0) & writeoff_expiry("expiry_date", as_of))
                .groupBy("product_id", "warehouse_id")
                .agg(F.sum("quantity").cast("long").alias("available"))
                .join(warehouses, "warehouse_id")
                .select(F.lit("stock_out").alias("rule"), "product_id",
                        F.col("wh_shop_id").alias("shop_id"), "warehouse_id", "available"))
    return per_warehouse.unionByName(per_shop).unionByName(writeoff)


AVAILABLE_STOCK_SQL = """
SELECT 'warehouse' AS rule, product_id, shop_id, warehouse_id, sum(quantity)::BIGINT AS available
FROM stock_lot WHERE warehouse_id IS NOT NULL
  AND (expiry_date IS NULL OR expiry_date >= DATE '2026-07-01')
GROUP BY product_id, shop_id, warehouse_id
UNION ALL
SELECT 'shop', product_id, shop_id, NULL::BIGINT, sum(quantity)::BIGINT
FROM stock_lot WHERE (expiry_date IS NULL OR expiry_date >= DATE '2026-07-01')
GROUP BY product_id, shop_id
UNION ALL
SELECT 'stock_out', l.product_id, w.shop_id, l.warehouse_id, sum(l.quantity)::BIGINT
FROM stock_lot l JOIN warehouse w ON w.id = l.warehouse_id
WHERE l.quantity > 0 AND (l.expiry_date IS NULL OR l.expiry_date >= DATE '2026-06-30')
GROUP BY l.product_id, w.shop_id, l.warehouse_id
"""


def stock_expiry_exposure(t: Tables, as_of: datetime, horizon_days: int = 30) -> DataFrame:
    """Per shop, units in positive lots: expired, due within the horizon, later, undated."""
    today = as_of.date()
    due_end = today + timedelta(days=horizon_days)
    exp = F.col("expiry_date")
    q = F.col("quantity")

    def bucket(cond):
        return F.coalesce(F.sum(F.when(cond, q)), F.lit(0)).cast("long")

    return (t.stock_lot.filter(q > 0).groupBy("shop_id")
            .agg(bucket(exp < date_lit(today)).alias("expired_units"),
                 bucket((exp >= date_lit(today)) & (exp <= date_lit(due_end))).alias("due_units"),
                 bucket(exp > date_lit(due_end)).alias("later_units"),
                 bucket(exp.isNull()).alias("undated_units")))


STOCK_EXPIRY_EXPOSURE_SQL = """
SELECT shop_id,
  coalesce(sum(quantity) FILTER (WHERE expiry_date < DATE '2026-06-30'), 0)::BIGINT AS expired_units,
  coalesce(sum(quantity) FILTER (WHERE expiry_date BETWEEN DATE '2026-06-30' AND DATE '2026-07-30'), 0)::BIGINT AS due_units,
  coalesce(sum(quantity) FILTER (WHERE expiry_date > DATE '2026-07-30'), 0)::BIGINT AS later_units,
  coalesce(sum(quantity) FILTER (WHERE expiry_date IS NULL), 0)::BIGINT AS undated_units
FROM stock_lot WHERE quantity > 0 GROUP BY shop_id
"""


def stock_cover_days(t: Tables, as_of: datetime, window_days: int = 30) -> DataFrame:
    """Days of recent sales that sellable stock covers, per (shop, product)."""
    available = (t.stock_lot.filter(sellable_expiry("expiry_date", as_of))
                 .groupBy("shop_id", "product_id")
                 .agg(F.sum("quantity").cast("long").alias("available")))
    orders = (t.shop_order
              .filter(completed() & (F.col("created_at") >= ts_lit(as_of - timedelta(days=window_days)))
                      & (F.col("created_at") < ts_lit(as_of)))
              .select(F.col("id").alias("order_id"), "shop_id"))
    sold = (t.order_line.select("order_id", "product_id", "quantity").join(orders, "order_id")
            .groupBy("shop_id", "product_id").agg(F.sum("quantity").cast("long").alias("sold")))
    both = available.join(sold, ["shop_id", "product_id"], "full")
    avail = F.coalesce(F.col("available"), F.lit(0))
    sold_c = F.coalesce(F.col("sold"), F.lit(0))
    cover = F.when(sold_c > 0, avail.cast("double") / (sold_c.cast("double") / F.lit(float(window_days))))
    return both.select("shop_id", "product_id", avail.cast("long").alias("available"),
                       sold_c.cast("long").alias("sold"), cover.alias("cover_days"))


STOCK_COVER_DAYS_SQL = """
WITH a AS (SELECT shop_id, product_id, sum(quantity) AS available FROM stock_lot
           WHERE expiry_date IS NULL OR expiry_date >= DATE '2026-07-01' GROUP BY ALL),
s AS (SELECT o.shop_id, l.product_id, sum(l.quantity) AS sold
      FROM order_line l JOIN shop_order o ON o.id = l.order_id
      WHERE o.status = 'thành công' AND o.created_at >= TIMESTAMP '2026-05-31 12:00:00'
        AND o.created_at < TIMESTAMP '2026-06-30 12:00:00' GROUP BY ALL)
SELECT coalesce(a.shop_id, s.shop_id) AS shop_id, coalesce(a.product_id, s.product_id) AS product_id,
       coalesce(a.available, 0)::BIGINT AS available, coalesce(s.sold, 0)::BIGINT AS sold,
       CASE WHEN coalesce(s.sold, 0) > 0
            THEN coalesce(a.available, 0)::DOUBLE / (s.sold::DOUBLE / 30.0) END AS cover_days
FROM a FULL OUTER JOIN s ON a.shop_id = s.shop_id AND a.product_id = s.product_id
"""


def stock_transfers(t: Tables, as_of: datetime, window_days: int = 30) -> DataFrame:
    """Units to move between shops, so that those that run out are filled from those with too much.

    A shop needs what it sold in the window beyond its stock, and can spare stock beyond twice
    what it sold. Per product, needs and spare units are laid end to end, largest first, ties by
    shop; a shop gives to another what their stretches have in common.
    """
    available, sold = (F.greatest(F.col(name), F.lit(0)) for name in ("available", "sold"))
    shops = materialize(stock_cover_days(t, as_of, window_days)
                        .select("product_id", "shop_id", (sold - available).alias("needed"), (available - 2 * sold).alias("spare")))

    def laid_out(amount: str, shop: str) -> DataFrame:
        rows = shops.filter(F.col(amount) > 0).select("product_id", F.col("shop_id").alias(shop), amount)
        return running_total(rows, ["product_id"], [F.desc(amount), F.asc(shop)], amount, F.lit(0))

    moved = overlap_join(laid_out("spare", "from_shop"), laid_out("needed", "to_shop"), ["product_id"], ["from_shop"], ["to_shop"])
    return moved.withColumnRenamed("amount", "units")


STOCK_TRANSFERS_SQL = """
WITH c AS (SELECT product_id, shop_id, greatest(available, 0) AS available, greatest(sold, 0) AS sold
           FROM (""" + STOCK_COVER_DAYS_SQL + """)),
n AS (SELECT product_id, shop_id, sold - available AS units,
             sum(sold - available) OVER (PARTITION BY product_id ORDER BY sold - available DESC, shop_id) AS upto
      FROM c WHERE sold > available),
s AS (SELECT product_id, shop_id, available - 2 * sold AS units,
             sum(available - 2 * sold) OVER (PARTITION BY product_id ORDER BY available - 2 * sold DESC, shop_id) AS upto
      FROM c WHERE available > 2 * sold)
SELECT s.product_id, s.shop_id AS from_shop, n.shop_id AS to_shop,
       (least(s.upto, n.upto) - greatest(s.upto - s.units, n.upto - n.units))::BIGINT AS units
FROM s JOIN n ON n.product_id = s.product_id AND least(s.upto, n.upto) > greatest(s.upto - s.units, n.upto - n.units)
"""
