"""The batch checkouts and write-off must equal running the requests one at a time."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests import serial_model
from tillbook.operators import checkout
from tillbook.sources.requests import read_requests
from tillbook.sources.tables import Tables

AS_OF = datetime(2026, 6, 30, 12, 0, 0)


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _lots(t):
    return serial_model.Lots(_rows(t.stock_lot))


@pytest.fixture(params=["sf001", "sf0001", "odd"])
def location(request):
    return request.getfixturevalue(request.param)


def test_warehouse_checkout_equals_serial_run(spark, location):
    t = Tables.read(spark, location)
    log = read_requests(t)
    reqs = _rows(log.kind("checkout"))
    lots = _lots(t)
    next_id = t.shop_order.agg({"id": "max"}).first()[0] or 0
    want = serial_model.warehouse_checkout(reqs, lots, next_id, AS_OF)
    cs = checkout.checkout_warehouse(t, log, AS_OF)
    got = {r["request_id"]: r for r in _rows(cs.result)}
    assert set(got) == set(want)
    for rid, (ok, reason, order_id, extra) in want.items():
        g = got[rid]
        assert (g["accepted"], g["reason"], g["order_id"]) == (ok, reason, order_id), rid
        if ok:
            assert (g["lines_kept"], g["total_price"], g["tax"]) == extra, rid
    new_lots = {r["id"]: r["quantity"] for r in _rows(cs.changed["stock_lot"])}
    assert new_lots == lots.quantities()


@pytest.mark.parametrize("policy", ["each_lot", "fefo"])
def test_shop_checkout_equals_serial_run(spark, location, policy):
    t = Tables.read(spark, location)
    log = read_requests(t)
    reqs = _rows(log.kind("staff_checkout"))
    for r in reqs:
        for i, it in enumerate(r["items"] or []):
            it["line_no"] = i + 1
    users = {u["id"]: u["shop_id"] for u in _rows(t.app_user)}
    customers = {c["id"] for c in _rows(t.shop_customer)}
    stored = {r["shop_id"]: r["count"] for r in _rows(t.shop_order.groupBy("shop_id").count())}
    lots = _lots(t)
    next_id = t.shop_order.agg({"id": "max"}).first()[0] or 0
    want = serial_model.shop_checkout(reqs, lots, users, customers, stored, next_id, AS_OF,
                                      policy)
    cs = checkout.checkout_shop(t, log, AS_OF, policy)
    got = {r["request_id"]: r for r in _rows(cs.result)}
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert (g["accepted"], g["reason"]) == (w[0], w[1]), rid
        if w[0]:
            assert (g["order_id"], g["code"]) == (w[2], w[3]), rid
    new_lots = {r["id"]: r["quantity"] for r in _rows(cs.changed["stock_lot"])}
    assert new_lots == lots.quantities()


def test_short_codes_leave_price_and_category_out(spark, sf0001):
    t = Tables.read(spark, sf0001)
    cs = checkout.checkout_shop(t, read_requests(t), AS_OF, code_style="short")
    codes = [r["code"] for r in cs.result.where("accepted").collect()]
    assert codes and all(len(code) == 6 and code.startswith("ORD") for code in codes)
    lines = cs.appended["order_line"]
    assert lines.count() and lines.where("price is not null or category_id is not null or total_price is null").isEmpty()


@pytest.mark.parametrize("policy", ["each_lot", "fefo"])
def test_write_off_equals_serial_run(spark, location, policy):
    t = Tables.read(spark, location)
    log = read_requests(t)
    reqs = _rows(log.kind("stock_out"))
    products = {r["id"] for r in _rows(t.product)}
    warehouses = {r["id"] for r in _rows(t.warehouse)}
    users = {r["id"] for r in _rows(t.app_user)}
    lots = _lots(t)
    want = serial_model.write_off(reqs, lots, products, warehouses, users, AS_OF, policy)
    cs = checkout.stock_out(t, log, AS_OF, policy)
    got = {r["request_id"]: r for r in _rows(cs.result)}
    assert set(got) == set(want)
    for rid, (ok, reason, log_id) in want.items():
        assert (got[rid]["accepted"], got[rid]["reason"], got[rid]["new_log_id"]) == \
            (ok, reason, log_id), rid
    new_lots = {r["id"]: r["quantity"] for r in _rows(cs.changed["stock_lot"])}
    assert new_lots == lots.quantities()
