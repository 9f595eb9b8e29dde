"""Batches that follow each other, published checkouts and requests with odd bodies."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillbook import jobs
from tillbook.operators import masterdata
from tillbook.session import checkpoint_location
from tillbook.sources import publish
from tillbook.sources.requests import parse_kind
from tillbook.sources.tables import Tables


def test_ten_batches_in_a_row_all_get_unused_codes(spark):
    stored = []
    for batch in range(10):
        product = spark.createDataFrame([(c,) for c in stored], "code string")
        requests = spark.range(batch * 3 + 1, batch * 3 + 4).withColumnRenamed("id", "request_id")
        rows = masterdata.assign_product_codes(Tables(spark, {"product": product}), requests).collect()
        codes = [r["code"] for r in rows]
        assert all(c and len(c) == 11 and c[0] != "0" for c in codes)
        assert not set(codes) & set(stored) and len(set(codes)) == 3
        stored += codes


def test_odd_bodies(spark):
    # Bodies made up for this test.
    bodies = ['{"items": "x"}', '{"items": 5}', '{"items": {"a": 1}}', '{"items": []}', '{"customer_id": 1}',
              '{"items": null}', '{"items": [{"price": 12345678901234567890, "expiry_date": "2020-01-01"}]}']
    rows = spark.createDataFrame([(i, 1, "checkout", b) for i, b in enumerate(bodies)],
                                 "request_id long, user_id long, kind string, body string")
    rows = rows.withColumns({"sent_at": F.lit(None), "received_at": F.lit(None)})
    parsed = {r["request_id"]: r for r in parse_kind(rows, "checkout").collect()}
    assert [parsed[i]["parsed"] for i in range(7)] == [False, False, False, True, True, True, True]
    assert parsed[6]["items"][0]["price"] is None
    assert str(parsed[6]["items"][0]["expiry_date"]) == "2020-01-01"


def test_write_off_publishes_log_stock_and_rejects_together(spark, sf0001):
    import os

    report = jobs.stock_out(spark, sf0001)
    root = f"{checkpoint_location(spark)}/published"
    newest = max((os.path.join(root, d) for d in os.listdir(root)), key=os.path.getmtime)
    tables = publish.read_published(spark, newest)
    accepted = report.where("accepted").count()
    assert tables["stock_out_log"].count() == accepted > 0
    assert tables["rejects"].count() == report.count() - accepted
    before = spark.read.parquet(f"{sf0001}/stock_lot.parquet")
    assert tables["stock_lot"].count() == before.count()
    assert tables["stock_lot"].agg(F.sum("quantity")).first() != before.agg(F.sum("quantity")).first()
