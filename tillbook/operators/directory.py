"""Directory views: shops, warehouses, customers, users, and id lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import matches_search
from tillbook.functions.values import STAFF_ROLE
from tillbook.sources.tables import Tables

SHOP_COLS = ("id", "name", "address", "phone", "region", "status", "province", "district",
             "ward", "address_detail")

# Defaults shown for a user's shop when it is missing: name, and "no address".
UNKNOWN_SHOP_NAME = "Unknown Shop"
NO_ADDRESS = "Không có địa chỉ"


def search_shops(t: Tables, search: str = "", page: int = 1, limit: int = 10) -> DataFrame:
    """One page of shops whose name matches, id descending, with the total match count.

    An empty page still yields one row (shop columns NULL) carrying the total.
    """
    matches = t.shop.filter(matches_search(search, "name"))
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    page_rows = (matches.orderBy(F.col("id").desc())
                 .offset(max(page - 1, 0) * limit).limit(limit))
    return (total.join(page_rows, F.lit(True), "left")
            .select(*SHOP_COLS, F.col("total").cast("long").alias("total")))


SHOPS_FIRST_PAGE_SQL = """
WITH m AS (SELECT * FROM shop), n AS (SELECT count(*)::BIGINT AS total FROM m)
SELECT p.id, p.name, p.address, p.phone, p.region, p.status, p.province, p.district, p.ward,
       p.address_detail, n.total
FROM n LEFT JOIN (SELECT * FROM m ORDER BY id DESC LIMIT 10) p ON TRUE
"""


def active_shops(t: Tables) -> DataFrame:
    """Shops whose status is exactly 'active'."""
    return t.shop.filter(F.col("status") == F.lit("active")).select("id", "name")


ACTIVE_SHOPS_SQL = "SELECT id, name FROM shop WHERE status = 'active'"


def warehouses_with_shop(t: Tables, shop_id: int | None = None) -> DataFrame:
    """Warehouses of known shops with the shop name (one shop's when given)."""
    warehouses = t.warehouse
    if shop_id is not None:
        warehouses = warehouses.filter(F.col("shop_id") == F.lit(shop_id))
    shops = t.shop.select(F.col("id").alias("shop_id"), F.col("name").alias("shop_name"))
    return warehouses.join(shops, "shop_id").select("id", "name", "shop_id", "shop_name")


WAREHOUSES_WITH_SHOP_SQL = """
SELECT w.id, w.name, w.shop_id, s.name AS shop_name FROM warehouse w JOIN shop s ON s.id = w.shop_id
"""


def staff_warehouses(t: Tables, staff_id: int | None = None) -> DataFrame:
    """Per user with a shop, the warehouses of that shop."""
    users = t.app_user.filter(F.col("shop_id").isNotNull()).select(
        F.col("id").alias("staff_id"), "shop_id")
    if staff_id is not None:
        users = users.filter(F.col("staff_id") == F.lit(staff_id))
    return users.join(t.warehouse.select("id", "name", "shop_id"), "shop_id").select(
        "staff_id", "id", "name")


STAFF_WAREHOUSES_SQL = """
SELECT u.id AS staff_id, w.id, w.name FROM app_user u JOIN warehouse w ON w.shop_id = u.shop_id
"""


def customer_list(t: Tables) -> DataFrame:
    """All customers as stored, newest first."""
    return t.shop_customer.select("id", "name", "phone", "created_at").orderBy(
        F.col("created_at").desc(), F.col("id").desc())


CUSTOMER_LIST_SQL = "SELECT id, name, phone, created_at FROM shop_customer"


def staff_list(t: Tables) -> DataFrame:
    """Users whose role is exactly 'staff'."""
    return t.app_user.filter(F.col("role") == F.lit(STAFF_ROLE)).select(
        "id", "name", "phone", "role", "shop_id")


STAFF_LIST_SQL = "SELECT id, name, phone, role, shop_id FROM app_user WHERE role = 'staff'"


def users_with_shop(t: Tables) -> DataFrame:
    """All users (no password) with their shop name, id descending."""
    shops = t.shop.select(F.col("id").alias("shop_id"), F.col("name").alias("shop_name"))
    return (t.app_user.join(shops, "shop_id", "left")
            .select("id", "name", "phone", "role", "shop_id", "shop_name")
            .orderBy(F.col("id").desc()))


USERS_WITH_SHOP_SQL = """
SELECT u.id, u.name, u.phone, u.role, u.shop_id, s.name AS shop_name
FROM app_user u LEFT JOIN shop s ON s.id = u.shop_id
"""


def staff_profiles(t: Tables, staff_id: int | None = None) -> DataFrame:
    """Users with a shop id, with the shop's name and address or fixed defaults."""
    users = t.app_user.filter(F.col("shop_id").isNotNull())
    if staff_id is not None:
        users = users.filter(F.col("id") == F.lit(staff_id))
    shops = t.shop.select(F.col("id").alias("shop_id"), F.col("name").alias("s_name"),
                          F.col("address").alias("s_address"))
    return (users.select(F.col("id").alias("staff_id"), "shop_id").join(shops, "shop_id", "left")
            .select("staff_id", "shop_id",
                    F.coalesce(F.nullif(F.col("s_name"), F.lit("")), F.lit(UNKNOWN_SHOP_NAME))
                    .alias("shop_name"),
                    F.coalesce(F.nullif(F.col("s_address"), F.lit("")), F.lit(NO_ADDRESS))
                    .alias("shop_address")))


STAFF_PROFILES_SQL = """
SELECT u.id AS staff_id, u.shop_id,
       coalesce(nullif(s.name, ''), 'Unknown Shop') AS shop_name,
       coalesce(nullif(s.address, ''), 'Không có địa chỉ') AS shop_address
FROM app_user u LEFT JOIN shop s ON s.id = u.shop_id WHERE u.shop_id IS NOT NULL
"""


LOOKUP_TABLES = ("shop", "warehouse", "category")


def lookup(t: Tables, table_name: str, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Which of the requested ids exist in shop, warehouse or category, with the name."""
    if table_name not in LOOKUP_TABLES:
        raise ValueError(f"lookup supports {LOOKUP_TABLES}, not {table_name!r}")
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("id"))
    else:
        wanted = t.spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    wanted = wanted.filter(F.col("id").isNotNull()).distinct()
    rows = t[table_name].select("id", F.col("name").alias("_name"), F.lit(True).alias("_found"))
    return (wanted.join(rows, "id", "left")
            .select(F.lit(table_name).alias("table_name"), "id",
                    F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                    F.col("_name").alias("name")))


def referenced_ids(t: Tables) -> dict[str, DataFrame]:
    """The ids other tables point at: shops of orders, warehouses and categories of lots."""
    return {
        "shop": t.shop_order.select(F.col("shop_id").alias("id"))
        .unionByName(t.warehouse.select(F.col("shop_id").alias("id"))),
        "warehouse": t.stock_lot.select(F.col("warehouse_id").alias("id"))
        .unionByName(t.category.select(F.col("warehouse_id").alias("id"))),
        "category": t.stock_lot.select(F.col("category_id").alias("id"))
        .unionByName(t.product_category.select(F.col("category_id").alias("id"))),
    }


def lookup_references(t: Tables) -> DataFrame:
    """Referential check: every id the other tables point at, found or not."""
    refs = referenced_ids(t)
    out = None
    for name in LOOKUP_TABLES:
        part = lookup(t, name, refs[name])
        out = part if out is None else out.unionByName(part)
    return out


LOOKUP_REFERENCES_SQL = """
WITH r AS (
  SELECT 'shop' AS table_name, shop_id AS id FROM shop_order
  UNION SELECT 'shop', shop_id FROM warehouse
  UNION SELECT 'warehouse', warehouse_id FROM stock_lot
  UNION SELECT 'warehouse', warehouse_id FROM category
  UNION SELECT 'category', category_id FROM stock_lot
  UNION SELECT 'category', category_id FROM product_category)
SELECT r.table_name, r.id,
       coalesce(s.id, w.id, c.id) IS NOT NULL AS found, coalesce(s.name, w.name, c.name) AS name
FROM r
LEFT JOIN shop s ON r.table_name = 'shop' AND s.id = r.id
LEFT JOIN warehouse w ON r.table_name = 'warehouse' AND w.id = r.id
LEFT JOIN category c ON r.table_name = 'category' AND c.id = r.id
WHERE r.id IS NOT NULL
"""
