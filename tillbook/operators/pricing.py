"""Sold prices beside the catalogue's prices, which change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.asof import latest_before
from tillbook.schemas import MONEY
from tillbook.operators.masterdata import checked_product_updates
from tillbook.sources.requests import RequestLog, duckdb_kind_sql
from tillbook.sources.tables import Tables


def _asked_price() -> Column:
    """What a customer is asked to pay: the sale price if there is one, else the list price."""
    return F.when(F.col("sale_price") > 0, F.col("sale_price")).otherwise(F.col("price")).cast(MONEY)


def price_at_sale(t: Tables, log: RequestLog) -> DataFrame:
    """Each order line's price beside the product's price when the line was created.

    The price in force is that of the last accepted product update received by then, else the
    stored one; later changes never alter earlier sales. Lines of unknown products have none.
    """
    changes = checked_product_updates(t, log).filter(F.col("reason").isNull()).select(
        "product_id", F.col("received_at").alias("changed_at"), "request_id", _asked_price().alias("changed_price"))
    lines = t.order_line.select(F.col("id").alias("line_id"), "product_id", F.col("price").alias("sold_price"), "created_at")
    priced = latest_before(lines, changes, key="product_id", time="created_at", changed="changed_at",
                           order=["request_id"], values=["changed_at", "changed_price"])
    stored = t.product.select(F.col("id").alias("product_id"), _asked_price().alias("stored_price"))
    in_force = F.coalesce("changed_price", "stored_price")
    return priced.join(stored, "product_id", "left").select(
        "line_id", "product_id", "sold_price", in_force.alias("price_in_force"), "changed_at",
        (F.col("sold_price") - in_force).cast(MONEY).alias("difference"))


PRICE_AT_SALE_SQL = """
WITH c AS (SELECT r.id AS product_id, r.received_at AS changed_at,
                  CASE WHEN r.sale_price > 0 THEN r.sale_price ELSE r.price END AS price
           FROM (""" + duckdb_kind_sql("product_update") + """) r
           WHERE r.name <> '' AND r.price <> 0 AND r.id IN (SELECT id FROM product)
           QUALIFY row_number() OVER (PARTITION BY r.id, r.received_at ORDER BY r.request_id DESC) = 1),
l AS (SELECT l.id AS line_id, l.product_id, l.price AS sold_price, l.created_at,
             CASE WHEN p.sale_price > 0 THEN p.sale_price ELSE p.price END AS stored_price
      FROM order_line l LEFT JOIN product p ON p.id = l.product_id)
SELECT l.line_id, l.product_id, l.sold_price, coalesce(c.price, l.stored_price)::DECIMAL(18,2) AS price_in_force,
       c.changed_at, (l.sold_price - coalesce(c.price, l.stored_price))::DECIMAL(18,2) AS difference
FROM l ASOF LEFT JOIN c ON c.product_id = l.product_id AND c.changed_at <= l.created_at
"""
