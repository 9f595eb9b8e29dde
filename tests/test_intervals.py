"""The overlap join against a nested loop, with one key in many tasks and very unequal lengths."""

from __future__ import annotations

import numpy as np
import pytest

from tillbook.functions.intervals import overlap_join


def _tiles(key, sizes, prefix):
    ends = np.cumsum(sizes)
    return [(key, f"{prefix}{i}", int(end - size), int(end)) for i, (size, end) in enumerate(zip(sizes, ends))]


@pytest.fixture()
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_overlaps_of_a_busy_key(spark, many_parts):
    rng = np.random.default_rng(11)
    huge = [1] * 300 + [10**9] + [1] * 300
    left = _tiles(1, [1] * 500 + [5 * 10**8, 5 * 10**8, 300], "l") + _tiles(2, rng.integers(0, 9, 60), "l") + [(None, "l", 0, 5)]
    right = _tiles(1, huge, "r") + _tiles(2, rng.integers(0, 30, 12), "r") + [(None, "r", 0, 5), (3, "r", 0, 5)]
    frames = [spark.createDataFrame(rows, f"k long, {name} string, lo long, hi long") for rows, name in ((left, "l"), (right, "r"))]
    got = sorted(tuple(row) for row in overlap_join(*frames, ["k"], ["l"], ["r"]).collect())
    want = sorted((k, a, b, min(h1, h2) - max(l1, l2)) for k, a, l1, h1 in left for k2, b, l2, h2 in right
                  if k is not None and k == k2 and min(h1, h2) > max(l1, l2))
    assert got == want


def test_many_units_may_ask_for_one_place(spark, many_parts):
    units = [(1, f"u{i}", i % 40, i % 40 + 1) for i in range(200)]
    right = _tiles(1, [3, 1, 1, 20, 10], "r")
    frames = [spark.createDataFrame(rows, f"k long, {name} string, lo long, hi long") for rows, name in ((units, "l"), (right, "r"))]
    got = sorted(tuple(row) for row in overlap_join(*frames, ["k"], ["l"], ["r"]).collect())
    assert got == sorted((1, a, b, 1) for _, a, lo, _ in units for _, b, low, high in right if low <= lo < high)
