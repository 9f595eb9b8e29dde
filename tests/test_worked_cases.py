"""Worked cases on tiny tables the tests build (all rows below are made up for the test)."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.functions.region import classify_region
from tillbook.functions.text import matches_search
from tillbook.operators import checkout, masterdata, reports
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sources.requests import read_requests
from tillbook.sources.tables import Tables

AS_OF = datetime(2026, 6, 30, 12, 0, 0)
D = AS_OF.date()
T0 = datetime(2026, 6, 1, 9, 0, 0)


def frame(spark, table, rows):
    schema = TABLE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def tables(spark, **rows):
    return Tables(spark, {name: frame(spark, name, r) for name, r in rows.items()})


def requests(kind, bodies, user_id=1):
    return [{"request_id": i + 1, "user_id": user_id, "kind": kind,
             "sent_at": T0 + timedelta(minutes=i), "received_at": T0 + timedelta(minutes=i),
             "body": json.dumps(b)} for i, b in enumerate(bodies)]


def lot(i, q, expiry=None, product=1, shop=1, warehouse=1):
    return {"id": i, "product_id": product, "shop_id": shop, "warehouse_id": warehouse,
            "quantity": q, "expiry_date": expiry, "created_by": 1, "created_at": T0,
            "image_id": 1, "category_id": 1}


BASE = dict(
    app_user=[{"id": 1, "name": "An", "phone": "0900000001", "role": "staff", "shop_id": 1}],
    shop_customer=[{"id": 1, "name": "Khách lẻ", "phone": "0000000000", "created_at": T0}],
    product=[{"id": 1, "code": "10000000001", "name": "Gạo", "price": Decimal("100"),
              "created_by": 1, "updated_by": 1, "created_at": T0}],
    warehouse=[{"id": 1, "name": "Kho 1", "shop_id": 1}],
    shop_order=[],
)


def item(q, price=100, product=1, **kw):
    return {"product_id": product, "product_code": "10000000001", "product_name": "Gạo",
            "quantity": q, "price": price, **kw}


def wh_order(*items_, total=0):
    return {"customer_id": 1, "shop_id": 1, "warehouse_id": 1, "payment_method": "tiền mặt",
            "total": total, "items": list(items_)}


def staff_order(*items_):
    return {"customer_id": 1, "payment_method": "tiền mặt", "total": 0, "items": list(items_)}


def test_fefo_takes_earliest_expiry_first_and_undated_last(spark):
    lots = [lot(1, 5, D + timedelta(days=9)), lot(2, 3, D + timedelta(days=2)), lot(3, 10),
            lot(4, 7, D - timedelta(days=1))]
    t = tables(spark, stock_lot=lots, **BASE)
    lines = spark.createDataFrame(
        [(1, 1, T0, 1, 1, 1, 9)],
        "request_id long, line_no int, received_at timestamp_ntz, product_id long, "
        "shop_id long, warehouse_id long, quantity long")
    got = {(r["lot_id"], r["quantity"]) for r in checkout.allocate_fefo(t, lines, AS_OF).collect()}
    assert got == {(2, 3), (1, 5), (3, 1)}


def test_fefo_reports_shortfall(spark):
    t = tables(spark, stock_lot=[lot(1, 4)], **BASE)
    lines = spark.createDataFrame(
        [(1, 1, T0, 1, 1, 1, 3), (2, 1, T0 + timedelta(1), 1, 1, 1, 3)],
        "request_id long, line_no int, received_at timestamp_ntz, product_id long, "
        "shop_id long, warehouse_id long, quantity long")
    got = {(r["request_id"], r["lot_id"], r["quantity"])
           for r in checkout.allocate_fefo(t, lines, AS_OF).collect()}
    assert got == {(1, 1, 3), (2, 1, 1), (2, None, 2)}


def test_lines_without_a_warehouse_are_short(spark):
    t = tables(spark, stock_lot=[lot(1, 4)], **BASE)
    lines = spark.createDataFrame(
        [(1, 1, T0, 1, 1, None, 3), (2, 1, T0, None, None, None, 2)],
        "request_id long, line_no int, received_at timestamp_ntz, product_id long, "
        "shop_id long, warehouse_id long, quantity long")
    assert {tuple(r) for r in checkout.allocate_fefo(t, lines, AS_OF).collect()} == {(1, 1, None, 3), (2, 1, None, 2)}


def test_lots_of_the_demanded_expiry_lose_stock_too(spark):
    yesterday = D - timedelta(days=1)
    lots = [lot(1, 9), lot(2, 9, D), lot(3, 9, yesterday), lot(4, 9, D, shop=2)]
    t = tables(spark, stock_lot=lots, **BASE)
    demands = spark.createDataFrame(
        [(1, 1, None, D, 2, "shop"), (1, 1, None, None, 3, "shop"), (1, None, 1, None, 1, "stock_out")],
        "product_id long, shop_id long, warehouse_id long, expiry_date date, quantity long, rule string")
    after = {r["id"]: r["new_quantity"] for r in checkout.deduct_each_lot(t, demands, AS_OF).collect()}
    # Undated: 2 + 3 and the write-off; today: 2 and the write-off; yesterday: nothing matches.
    assert after == {1: 3, 2: 6, 3: 9, 4: 8}


def test_zero_total_guard_needs_no_tax_of_either_sign(spark):
    reqs = requests("checkout", [wh_order(item(-1), total=-100), wh_order(item(1, price=0.1), total=0.1)])
    t = tables(spark, stock_lot=[lot(1, 10)], api_request=reqs, **BASE)
    rows = checkout.checkout_warehouse(t, read_requests(t), AS_OF).result.collect()
    assert {r["request_id"]: (r["total_price"], r["tax"]) for r in rows} == {
        1: (Decimal("-108.00"), Decimal("-8.00")), 2: (Decimal("0.00"), Decimal("0.00"))}


def test_units_of_an_id_that_is_no_user_are_zero(spark):
    order = {"id": 1, "code": "ORD001", "customer_id": 1, "shop_id": 1, "total_price": Decimal(1), "tax": Decimal(0),
             "payment_method": "tiền mặt", "status": "thành công", "created_by": 99, "created_at": T0}
    line = {"id": 1, "order_id": 1, "product_id": 1, "product_code": "x", "product_name": "x", "quantity": 5,
            "total_price": Decimal(1), "created_by": 99, "created_at": T0}
    t = tables(spark, **{**BASE, "shop_order": [order]}, order_line=[line])
    assert [tuple(r) for r in reports.staff_units_sold(t, None, AS_OF, staff_id=99).collect()] == [(99, 0)]


def test_numbers_end_with_their_last_digit_and_lateness_rounds_down(spark):
    reqs = requests("lot_delete", [{"id": "12"}, {"id": "12\n"}])
    reqs[0]["received_at"] -= timedelta(milliseconds=1500)
    t = tables(spark, api_request=reqs)
    rows = {r["request_id"]: (r["parsed"], r["late_seconds"]) for r in read_requests(t).summary().collect()}
    assert rows == {1: (True, -2), 2: (False, 0)}


def test_warehouse_admission_is_not_a_prefix_sum(spark):
    reqs = requests("checkout", [wh_order(item(8)), wh_order(item(5)), wh_order(item(2))])
    t = tables(spark, stock_lot=[lot(1, 10)], api_request=reqs, **BASE)
    cs = checkout.checkout_warehouse(t, read_requests(t), AS_OF)
    got = {r["request_id"]: r["accepted"] for r in cs.result.collect()}
    assert got == {1: True, 2: False, 3: True}
    assert cs.changed["stock_lot"].first()["quantity"] == 0


def test_repeated_lines_undo_warehouse_order_but_oversell_shop_order(spark):
    reqs = requests("checkout", [wh_order(item(6), item(6))])
    t = tables(spark, stock_lot=[lot(1, 10)], api_request=reqs, **BASE)
    cs = checkout.checkout_warehouse(t, read_requests(t), AS_OF)
    assert cs.result.first()["reason"] == "shortfall"
    assert cs.changed["stock_lot"].first()["quantity"] == 10
    reqs = requests("staff_checkout", [staff_order(item(6), item(6))])
    t = tables(spark, stock_lot=[lot(1, 10)], api_request=reqs, **BASE)
    cs = checkout.checkout_shop(t, read_requests(t), AS_OF)
    assert cs.result.first()["accepted"]
    assert cs.changed["stock_lot"].first()["quantity"] == -2


def test_each_lot_over_deduction(spark):
    reqs = requests("staff_checkout", [staff_order(item(4))])
    t = tables(spark, stock_lot=[lot(1, 5), lot(2, 3)], api_request=reqs, **BASE)
    cs = checkout.checkout_shop(t, read_requests(t), AS_OF)
    assert {r["id"]: r["quantity"] for r in cs.changed["stock_lot"].collect()} == {1: 1, 2: -1}
    cs = checkout.checkout_shop(t, read_requests(t), AS_OF, policy="fefo")
    assert {r["id"]: r["quantity"] for r in cs.changed["stock_lot"].collect()} == {1: 1, 2: 3}
    reqs = requests("stock_out", [{"product_id": 1, "warehouse_id": 1, "quantity": 4}])
    t = tables(spark, stock_lot=[lot(1, 5), lot(2, 3)], api_request=reqs, **BASE)
    cs = checkout.stock_out(t, read_requests(t), AS_OF)
    assert {r["id"]: r["quantity"] for r in cs.changed["stock_lot"].collect()} == {1: 1, 2: -1}
    cs = checkout.stock_out(t, read_requests(t), AS_OF, policy="fefo")
    assert {r["id"]: r["quantity"] for r in cs.changed["stock_lot"].collect()} == {1: 1, 2: 3}


def test_lenient_and_strict_screening(spark):
    reqs = requests("checkout", [wh_order(item(1), item(1, price=0))])
    t = tables(spark, stock_lot=[lot(1, 10)], api_request=reqs, **BASE)
    kept = {r["line_no"]: r["kept"] for r in
            checkout.screen_order_items(t, read_requests(t), AS_OF).collect()}
    assert kept == {1: True, 2: False}
    reqs = requests("staff_checkout", [staff_order(item(1), item(1, price=0))])
    t = tables(spark, stock_lot=[lot(1, 10)], api_request=reqs, **BASE)
    row = checkout.validate_staff_orders(t, read_requests(t), AS_OF).first()
    assert (row["reason"], row["bad_line_no"]) == ("bad_line", 2)


def test_tax_rounding_modes(spark):
    sub = spark.createDataFrame([(Decimal("1010.00"),)], "s decimal(18,2)")
    row = sub.select(checkout.tax_of(F.col("s"), "cents").alias("c"),
                     checkout.tax_of(F.col("s"), "whole").alias("w")).first()
    assert (row["c"], row["w"]) == (Decimal("80.80"), Decimal("81.00"))


def test_zero_total_guard_keeps_zeros(spark):
    reqs = requests("checkout", [wh_order(item(1, price=0.10), total=0.10)])
    t = tables(spark, stock_lot=[lot(1, 10)], api_request=reqs, **BASE)
    row = checkout.checkout_warehouse(t, read_requests(t), AS_OF).result.first()
    assert row["accepted"] and row["total_price"] == 0 and row["tax"] == 0


def test_region_examples(spark):
    names = ["Thành phố Hà Nội", "TỈNH Nghệ An", "TP Hồ Chí Minh", "TP. Hồ Chí Minh",
             "Tỉnh Hải Dương", "hà nội", " Tỉnh Hà Nội", None]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = [r[0] for r in df.select(classify_region("p")).collect()]
    assert got == ["bac", "trung", "nam", "khac", "khac", "khac", "khac", "khac"]


def test_search_ignores_case_and_accents_and_keeps_wildcards(spark):
    df = spark.createDataFrame([("Nguyễn",), ("Đặng",), (None,)], "n string")
    for term, want in (("nguyen", 1), ("Nguy_n", 1), ("dang", 0), ("đặng", 1), ("", 3)):
        assert df.filter(matches_search(term, "n")).count() == want, term


def test_names_of_any_script_match_themselves(spark):
    names = ["Андрей", "한국", "Ώρα", "Zoë", "ไทยกั", "हिन्दी", "東京", "Đặng"]
    for name in names:
        df = spark.createDataFrame([(f"x {name} y",), ("other",)], "name string")
        assert df.filter(matches_search(name, "name")).count() == 1, name


def test_sequence_codes(spark):
    orders = [{"id": i, "code": "x", "customer_id": 1, "shop_id": 3, "total_price": Decimal(0),
               "tax": Decimal(0), "payment_method": "tiền mặt", "created_by": 1, "created_at": T0}
              for i in range(1, 42)]
    t = tables(spark, shop_order=orders)
    new = spark.createDataFrame([(1, T0, 3)], "request_id long, received_at timestamp_ntz, shop_id long")
    assert checkout.sequence_codes(t, new).first()["code"] == "ORD3-0042"
    big = spark.range(9999).select((F.col("id") + 1).alias("id"), F.lit(3).cast("long").alias("shop_id"))
    t = Tables(spark, {"shop_order": big})
    assert checkout.sequence_codes(t, new).first()["code"] == "ORD3-10000"


def test_resolve_customers_reuses_phone(spark):
    reqs = requests("customer_resolve", [{"name": "An", "phone": "0912345678"},
                                         {"name": "Bình", "phone": "0912345678"},
                                         {"name": "Chi", "phone": "091234567"}])
    t = tables(spark, api_request=reqs, **BASE)
    cs = masterdata.resolve_customers(t, read_requests(t))
    rows = {r["request_id"]: r for r in cs.result.collect()}
    assert rows[1]["created"] and not rows[2]["created"]
    assert rows[1]["customer_id"] == rows[2]["customer_id"] == 2
    assert rows[3]["reason"] == "bad_phone"
    names = [r["name"] for r in cs.changed["shop_customer"].filter("id = 2").collect()]
    assert names == ["An"]


def test_delete_products_judges_net_stock(spark):
    prods = BASE["product"] + [{**BASE["product"][0], "id": 2, "code": "10000000002"}]
    lots = [lot(1, 3), lot(2, -3), lot(3, 1, D - timedelta(days=5), product=2)]
    reqs = requests("product_delete", [{"id": 1}, {"id": 2}])
    base = {**BASE, "product": prods}
    t = tables(spark, api_request=reqs, stock_lot=lots, product_image=[], product_category=[],
               **base)
    got = {r["product_id"]: r["reason"] for r in
           masterdata.delete_products(t, read_requests(t)).result.collect()}
    assert got == {1: None, 2: "has_stock"}


def test_overview_of_empty_tables_is_one_row_of_zeros(spark):
    t = tables(spark, shop_order=[], shop_customer=[], order_line=[])
    row = reports.sales_overview(t).collect()
    assert len(row) == 1 and tuple(row[0]) == (0, Decimal("0.00"), 0, 0)


@pytest.mark.parametrize("range_name,want", [("week", 2), ("today", 0)])
def test_week_and_today_bounds(spark, range_name, want):
    times = [datetime(2026, 6, 22, 23, 59, 59), datetime(2026, 6, 23), datetime(2026, 7, 1, 9)]
    orders = [{"id": i + 1, "code": "c", "customer_id": 1, "shop_id": 1,
               "total_price": Decimal(108), "tax": Decimal(8), "payment_method": "tiền mặt",
               "status": "thành công", "created_by": 1, "created_at": ts}
              for i, ts in enumerate(times)]
    t = tables(spark, shop_order=orders)
    assert reports.daily_revenue(t, range_name, AS_OF).count() == want
