"""The last change before each row, against a nested loop (times and keys are made up)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tillbook.functions.asof import latest_before

START = datetime(2026, 1, 1)


def test_latest_before_equals_a_nested_loop(spark):
    draw = random.Random(5)

    def moment():
        return START + timedelta(minutes=15 * draw.randrange(400))

    # Key 1 has a third of all rows, key 9 no change; times repeat, keys and times may be missing.
    rows = [(i, draw.choice([1, 1, 2, 3, 9, None]), draw.choice([moment(), moment(), moment(), None])) for i in range(600)]
    changes = [(draw.choice([1, 1, 2, 3, None]), moment(), i, draw.choice([i * 10, None])) for i in range(80)]
    found = latest_before(
        spark.createDataFrame(rows, "id long, k long, at timestamp_ntz"),
        spark.createDataFrame(changes, "k long, changed timestamp_ntz, n long, price long"),
        key="k", time="at", changed="changed", order=["n"], values=["n", "price"]).collect()
    expected = {}
    for i, key, at in rows:
        earlier = [c for c in changes if key is not None and at is not None and c[0] == key and c[1] <= at]
        last = max(earlier, key=lambda c: (c[1], c[2]), default=(None,) * 4)
        expected[i] = (i, key, at, last[2], last[3])
    assert len(found) == len(rows) and {r["id"]: tuple(r) for r in found} == expected
