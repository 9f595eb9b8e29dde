"""Declared types of the stored tables.

Ids, counts and quantities are BIGINT (lots may go negative), money is DECIMAL(18,2),
weight DECIMAL(10,2), event times TIMESTAMP_NTZ and expiry dates DATE (NULL never expires).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
WEIGHT = DecimalType(10, 2)
# Sums of money columns are reported at this width.
MONEY_SUM = DecimalType(28, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


L, S, TS, D = LongType(), StringType(), TimestampNTZType(), DateType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "shop": _struct(("id", L), ("name", S), ("address", S), ("phone", S), ("region", S),
                    ("status", S), ("province", S), ("district", S), ("ward", S),
                    ("address_detail", S)),
    "warehouse": _struct(("id", L), ("name", S), ("shop_id", L)),
    "category": _struct(("id", L), ("name", S), ("warehouse_id", L)),
    "app_user": _struct(("id", L), ("name", S), ("phone", S), ("role", S), ("shop_id", L)),
    "shop_customer": _struct(("id", L), ("name", S), ("phone", S), ("created_at", TS)),
    "product": _struct(("id", L), ("code", S), ("name", S), ("description", S),
                       ("price", MONEY), ("sale_price", MONEY), ("weight", WEIGHT),
                       ("unit", S), ("category_id", L), ("created_by", L),
                       ("updated_by", L), ("created_at", TS)),
    "product_image": _struct(("id", L), ("name", S), ("url", S), ("product_id", L),
                             ("created_at", TS)),
    "product_category": _struct(("product_id", L), ("category_id", L), ("created_by", L)),
    "stock_lot": _struct(("id", L), ("product_id", L), ("image_id", L), ("category_id", L),
                         ("warehouse_id", L), ("shop_id", L), ("quantity", L),
                         ("expiry_date", D), ("created_by", L), ("updated_by", L),
                         ("created_at", TS), ("updated_at", TS)),
    "shop_order": _struct(("id", L), ("code", S), ("customer_id", L), ("shop_id", L),
                          ("total_price", MONEY), ("tax", MONEY), ("payment_method", S),
                          ("status", S), ("created_by", L), ("created_at", TS)),
    "order_line": _struct(("id", L), ("order_id", L), ("product_id", L),
                          ("product_code", S), ("product_name", S), ("quantity", L),
                          ("price", MONEY), ("total_price", MONEY), ("category_id", L),
                          ("created_by", L), ("created_at", TS)),
    "api_request": _struct(("request_id", L), ("user_id", L), ("kind", S), ("sent_at", TS),
                           ("received_at", TS), ("body", S)),
    # Write-off log; it starts empty when a location does not have it yet.
    "stock_out_log": _struct(("id", L), ("product_id", L), ("quantity", L), ("reason", S),
                             ("created_by", L), ("created_at", TS)),
}

# The eleven stored tables a batch reads and validates.
STORED_TABLES = ("shop", "warehouse", "category", "app_user", "shop_customer", "product",
                 "product_image", "product_category", "stock_lot", "shop_order", "order_line")

# Tables that may be absent at a location and then start empty.
OPTIONAL_TABLES = ("stock_out_log",)

# Columns that must be filled, besides a table's own first-column id.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop": ("id",), "warehouse": ("id",), "category": ("id",), "app_user": ("id",),
    "shop_customer": ("id",), "product": ("id",), "product_image": ("id",),
    "product_category": ("product_id",),
    "stock_lot": ("id", "product_id", "shop_id", "quantity"),
    "shop_order": ("id", "shop_id", "created_by"),
    "order_line": ("id", "order_id", "product_id"),
}

# Tables whose first column is a unique id.
ID_TABLES = tuple(t for t in STORED_TABLES if t != "product_category")
