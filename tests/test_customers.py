"""Buyers per range against exact counts, ranks of ties, and customers stored twice."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np

from tests.oracle import duck
from tillbook.operators import customers
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sources.tables import Tables


def test_buyers_of_any_range_are_near_the_exact_count(spark, sf001):
    rng = np.random.default_rng(3)
    first = date(2025, 6, 20)
    ranges = [(None, date(1900, 1, 1), date(2999, 12, 31)), (1, date(2020, 1, 1), date(2020, 12, 31))]
    for _ in range(150):
        start = first + timedelta(days=int(rng.integers(0, 370)))
        shop = None if rng.random() < 0.4 else int(rng.integers(1, 65))
        ranges.append((shop, start, start + timedelta(days=int(rng.integers(0, 200)))))
    wanted = spark.createDataFrame(ranges, "shop_id long, from_day date, to_day date")
    summaries = customers.buyer_summaries(Tables.read(spark, sf001).shop_order)
    found = {tuple(row)[:3]: row["est_buyers"] for row in customers.buyers_in_range(summaries, wanted).collect()}
    con = duck(sf001)
    errors = []
    for shop, start, end in set(ranges):
        exact = con.execute("SELECT count(DISTINCT customer_id) FROM shop_order WHERE created_at::DATE BETWEEN ? AND ? "
                            "AND (?::BIGINT IS NULL OR shop_id = ?)", [start, end, shop, shop]).fetchone()[0]
        assert ((shop, start, end) in found) == (exact > 0)
        if exact:
            error = abs(found[shop, start, end] - exact)
            errors.append(0 if error <= 1 else error / exact)
    assert max(errors) <= 0.15 and np.mean(np.array(errors) > 0.05) <= 0.05


def test_equal_values_have_equal_ranks(spark):
    """Made-up orders: customers 1 to 5 have 1, 1, 2, 3 and 4 of them."""
    schema = TABLE_SCHEMAS["shop_order"]
    counts = {1: 1, 2: 1, 3: 2, 4: 3, 5: 4}
    rows = [{"customer_id": customer, "status": "thành công", "created_at": datetime(2026, 1, customer), "total_price": Decimal(10)}
            for customer, n in counts.items() for _ in range(n)]
    orders = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)
    segments = customers.customer_segments(Tables(spark, {"shop_order": orders}), datetime(2026, 6, 1)).collect()
    assert {r["customer_id"]: (r["recency"], r["frequency"]) for r in segments} == {
        1: (1, 1), 2: (2, 1), 3: (3, 3), 4: (4, 4), 5: (5, 5)}


def test_one_slip_in_name_or_phone_is_the_same_customer(spark):
    """Customers made up for the test."""
    rows = [(1, "Đỗ Thị Phúc", "0300000001"), (2, " PHUC  do thi", "+84 300 000 001"),
            (3, "Đỗ Thị Phục", "0300000009"),    # one digit off, same letters without accents
            (4, "Đỗ Thi Phux", "0300000001"),    # one letter off
            (5, "Đỗ Thi Phux", "0300000009"),    # like 3 and 4, but not like 1
            (6, "Đỗ Thị Phúc", "0300000099"),    # equal name, another phone than 1
            (7, "", "0300000001"), (8, "Đỗ Thị Phúc", None), (9, None, None), (10, "Lý An", "0300000001")]
    table = spark.createDataFrame(rows, "id long, name string, phone string")
    pairs = {tuple(row) for row in customers.same_customers(table).collect()}
    assert pairs == {(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 5), (4, 5), (3, 6)}


def test_keys_of_customers_are_never_broadcast(spark):
    """A small table of customers, made up for the test, has many times more keys."""
    table = spark.createDataFrame([(1, "Lý An", "0300000001"), (2, "ly an", "0300000001")], "id long, name string, phone string")
    pairs = customers.same_customers(table)
    assert [tuple(row) for row in pairs.collect()] == [(1, 2)]
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
