"""Most orders for scarce stock are decided without a replay, even if one shop has half of them."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests import test_checkout_serial as serial
from tillbook.operators import settling

ORDERS = 2_000


@pytest.fixture(autouse=True)
def never_few_enough(monkeypatch):
    monkeypatch.setattr(settling, "FEW_LINES", 0)


@pytest.fixture(scope="module")
def orders():
    """Made-up orders of one to three lines: (request, time, shop, line, product, quantity)."""
    rng = np.random.default_rng(5)
    start = datetime(2026, 1, 1)
    rows = []
    for request in range(ORDERS):
        shop = 1 if rng.random() < 0.5 else int(rng.integers(2, 20))
        products = rng.choice(40, size=rng.integers(1, 4), replace=False)
        rows += [(request, start + timedelta(minutes=7 * request), shop, line + 1, int(product), int(rng.integers(1, 6)))
                 for line, product in enumerate(products)]
    return rows


def test_shop_orders_are_mostly_settled_and_rightly(spark, orders):
    lots, units = 3, 60
    lines = spark.createDataFrame(
        [(*row[:4], False, row[4], None, row[5], units, lots, 0, 0) for row in orders],
        "request_id long, received_at timestamp_ntz, shop_id long, line_no int, doomed boolean, product_id long, "
        "expiry_class date, quantity long, sum_u long, n_u long, sum_e long, n_e long")
    settled = {r[0]: r[1] for r in settling.settle_shop_orders(lines).select("request_id", "accepted").distinct().collect()}

    taken, want, by_request = defaultdict(int), {}, defaultdict(list)
    for row in orders:
        by_request[row[0]].append(row)
    for request, rows in by_request.items():
        want[request] = all(q <= units - lots * taken[shop, product] for _, _, shop, _, product, q in rows)
        for _, _, shop, _, product, q in rows if want[request] else []:
            taken[shop, product] += q
    assert len(settled) == ORDERS
    assert all(answer is None or answer == want[request] for request, answer in settled.items())
    assert sum(answer is None for answer in settled.values()) < ORDERS / 10


def test_warehouse_orders_are_mostly_settled_and_rightly(spark, orders):
    positive, negative = 80, -5
    lines = spark.createDataFrame(
        [(*row[:3], 1, *row[3:], 0, positive, negative) for row in orders],
        "request_id long, received_at timestamp_ntz, shop_id long, warehouse_id long, line_no int, product_id long, "
        "quantity long, n_free long, pos0 long, neg0 long")
    settled = {(r[0], r[1]): r[2:] for r in settling.settle_warehouse_orders(lines).select(
        "request_id", "line_no", "settled", "kept").collect()}

    taken, still_open = defaultdict(int), 0
    for request, _, shop, line, product, quantity in orders:
        keeps = quantity <= positive + negative - taken[shop, product]
        is_settled, kept = settled[request, line]
        assert not is_settled or kept == keeps
        still_open += not is_settled
        taken[shop, product] += quantity * keeps
    assert still_open < len(orders) / 10


@pytest.mark.parametrize("policy", ["each_lot", "fefo"])
def test_write_offs_of_one_busy_product_are_mostly_settled_and_rightly(spark, policy):
    """Made-up write-offs, half of them of one product, which has lots of very different sizes."""
    rng = np.random.default_rng(8)
    lots = {1: [400, 400, 90, 90, 90, 7, 1, 3000]} | {p: rng.integers(1, 60, 3).tolist() for p in range(2, 20)}
    requests = [(i, datetime(2026, 1, 1) + timedelta(minutes=7 * i), 1 if rng.random() < 0.5 else int(rng.integers(2, 22)), 1,
                 int(rng.integers(1, 12))) for i in range(ORDERS)]
    rooms = settling.writeoff_room(
        spark.createDataFrame(requests, "request_id long, received_at timestamp_ntz, product_id long, warehouse_id long, quantity long"),
        spark.createDataFrame([(p, 1, q) for p, own in lots.items() for q in own], "product_id long, warehouse_id long, quantity long"), policy)
    settled = {r["request_id"]: r["accepted"] for r in settling.settle_writeoffs(rooms).collect()}
    assert len(settled) == ORDERS and sum(answer is None for answer in settled.values()) < ORDERS / 10
    for request, _, product, _, quantity in requests:
        left = [q for q in lots.get(product, []) if q > 0]
        fits = quantity <= sum(left)
        assert settled[request] in (None, fits)
        if fits and policy == "each_lot":
            lots[product] = [q - quantity for q in left]
        elif fits:
            lots[product] = [sum(left) - quantity]


def test_checkouts_by_bounds_equal_serial_run(spark, sf0001):
    serial.test_warehouse_checkout_equals_serial_run(spark, sf0001)
    serial.test_shop_checkout_equals_serial_run(spark, sf0001, "each_lot")


@pytest.mark.parametrize("policy", ["each_lot", "fefo"])
def test_write_offs_by_bounds_equal_serial_run(spark, sf0001, policy):
    serial.test_write_off_equals_serial_run(spark, sf0001, policy)
