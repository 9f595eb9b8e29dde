"""Worked cases of the sales analyses, on rows made up for the test."""

from __future__ import annotations

import os
from datetime import date, datetime

from tillbook.operators import sales_analysis
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sources import publish
from tillbook.sources.tables import Tables


def _table(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_lots_are_sold_one_after_the_other(spark):
    as_of = datetime(2026, 6, 1)
    orders = [{"id": 1, "shop_id": 1, "status": "thành công", "created_at": datetime(2026, 5, 20)}]
    lines = [{"id": 1, "order_id": 1, "product_id": 7, "quantity": 60}]
    lots = [{"id": i, "shop_id": 1, "product_id": 7, "quantity": q, "expiry_date": d} for i, q, d in [
        (1, 10, date(2026, 6, 4)), (2, 10, date(2026, 6, 7)), (3, 3, date(2026, 6, 8)), (4, 50, None),
        (5, 5, date(2026, 5, 31))]]
    t = Tables(spark, {"shop_order": _table(spark, "shop_order", orders), "order_line": _table(spark, "order_line", lines),
                       "stock_lot": _table(spark, "stock_lot", lots)})
    rows = {r["lot_id"]: float(r["unsold_units"]) for r in sales_analysis.expected_waste(t, as_of).collect()}
    assert rows == {1: 4.0, 2: 4.0, 3: 1.0}


def test_a_day_of_the_sales_table_is_read_alone_and_reruns_replace(spark, sf0001, scratch_dir):
    mart = sales_analysis.sales_mart(Tables.read(spark, sf0001))
    root = os.path.join(scratch_dir, "mart")
    first = sales_analysis.publish_sales_mart(spark, mart, root)
    sales_analysis.publish_sales_mart(spark, mart, root)
    latest = publish.read_published(spark, root)[sales_analysis.MART]
    assert latest.count() == first.count() == mart.count()
    day = mart.selectExpr("min(to_date(sold_at)) AS d").first()["d"]
    files = [path for path in latest.inputFiles() if f"sold_on={day}/" in path]
    assert spark.read.parquet(*files).count() == mart.where(f"to_date(sold_at) = DATE '{day}'").count() > 0
