"""Streams must give the batch answer whatever the batch sizes, restarts and redeliveries."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.oracle import assert_same, spark_rows
from tillbook.operators import checkout
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sources.requests import read_requests
from tillbook.sources.tables import Tables
from tillbook.streaming import checkout as checkout_stream
from tillbook.streaming import revenue, sessions, status_changes

AS_OF = datetime(2026, 6, 30, 12, 0, 0)


def _split(src: str, folder: str, parts: int, sort_by: str | None = None, reverse=False):
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_revenue_stream_ignores_arrival_order_and_restarts(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "orders")
    # Newest orders first: every later file holds late rows.
    _split(os.path.join(sf0001, "shop_order.parquet"), src, 6, "created_at", reverse=True)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    names = sorted(os.listdir(src))
    for step in (names[:2], names[2:]):
        for name in step:
            shutil.copy(os.path.join(src, name), os.path.join(staged, name))
        q = revenue.start_revenue_stream(spark, staged, out, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    assert_same(revenue.current_revenue(spark, out), sf0001, revenue.DAILY_REVENUE_PER_SHOP_SQL)


def test_micro_batches_of_checkouts_are_planned_adaptively(spark, sf0001, scratch_dir, monkeypatch):
    adaptive = []

    def observed(t, log, as_of, run=checkout.checkout_warehouse):
        adaptive.append(log.requests.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return run(t, log, as_of)

    monkeypatch.setattr(checkout, "checkout_warehouse", observed)
    q = checkout_stream.start_checkout_stream(
        spark, os.path.join(sf0001, "api_request.parquet"), sf0001, os.path.join(scratch_dir, "state"),
        os.path.join(scratch_dir, "ckpt"), AS_OF)
    q.awaitTermination()
    assert adaptive == ["true"]


def test_checkout_stream_equals_batch_with_restart_and_redelivery(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "requests")
    paths = _split(os.path.join(sf0001, "api_request.parquet"), src, 4, "received_at")
    # Made-up redelivery: copies of the first file's rows arrive again with the last file.
    copies = pq.read_table(paths[0])
    pq.write_table(copies, os.path.join(src, "part-999.parquet"))
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    names = sorted(os.listdir(src))
    for step in (names[:2], names[2:]):
        for name in step:
            shutil.copy(os.path.join(src, name), os.path.join(staged, name))
            # The file source takes files oldest first; give each copy its own second.
            stamp = 1_700_000_000 + names.index(name)
            os.utime(os.path.join(staged, name), (stamp, stamp))
        q = checkout_stream.start_checkout_stream(spark, staged, sf0001, state, ckpt, AS_OF,
                                                  max_files_per_trigger=1)
        q.awaitTermination()
    got = checkout_stream.stream_results(spark, state)
    t = Tables.read(spark, sf0001)
    want = checkout.checkout_warehouse(t, read_requests(t), AS_OF).result.select(
        "request_id", "accepted", "reason", "order_id", "lines_kept")
    assert spark_rows(got) == spark_rows(want)


def test_status_stream_ignores_arrival_order_and_restarts(spark, sf0001, scratch_dir):
    src, staged = os.path.join(scratch_dir, "requests"), os.path.join(scratch_dir, "staged")
    # Newest requests first: later files hold changes that must not replace those applied.
    _split(os.path.join(sf0001, "api_request.parquet"), src, 4, "received_at", reverse=True)
    os.makedirs(staged)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    names = sorted(os.listdir(src))
    for step in (names[:2], names[2:]):
        for name in step:
            shutil.copy(os.path.join(src, name), os.path.join(staged, name))
        status_changes.start_status_stream(Tables.read(spark, sf0001), staged, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same(status_changes.revenue_after_changes(spark, out), sf0001, status_changes.REVENUE_AFTER_CHANGES_SQL)


def test_spells_do_not_depend_on_batches_order_or_redelivery(spark, sf0001, scratch_dir):
    for reverse in (False, True):
        run = os.path.join(scratch_dir, f"reverse-{reverse}")
        src, staged = os.path.join(run, "requests"), os.path.join(run, "staged")
        paths = _split(os.path.join(sf0001, "api_request.parquet"), src, 5, "received_at", reverse=reverse)
        # Made-up redelivery: the first file's rows arrive again at the end.
        shutil.copy(paths[0], os.path.join(src, "part-999.parquet"))
        os.makedirs(staged)
        out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
        names = sorted(os.listdir(src))
        for step in (names[:2], names[2:]):
            for name in step:
                shutil.copy(os.path.join(src, name), os.path.join(staged, name))
            sessions.start_session_stream(spark, staged, out, ckpt, max_files_per_trigger=1).awaitTermination()
        assert_same(sessions.staff_sessions(spark, out), sf0001, sessions.STAFF_SESSIONS_SQL)
        assert_same(sessions.late_requests(spark, out).select("request_id"), sf0001,
                    "SELECT DISTINCT request_id FROM api_request WHERE received_at > sent_at + INTERVAL 2 DAY")


def test_a_late_request_joins_two_spells(spark, scratch_dir):
    """Requests made up for the test: exactly the gap apart begins a new spell, less does not."""
    src, out, ckpt = (os.path.join(scratch_dir, name) for name in ("src", "out", "ckpt"))
    batches = [[(1, 0, 0), (2, 10, 10), (3, 18, 18)], [(4, 5, 30)], [(5, 7, 56)]]
    found = []
    for batch in batches:
        rows = [(request, datetime(2026, 1, 1 + received // 24, received % 24), 9, "login", datetime(2026, 1, 1, sent), "{}")
                for request, sent, received in batch]
        columns = ["request_id", "received_at", "user_id", "kind", "sent_at", "body"]
        schema = StructType([TABLE_SCHEMAS["api_request"][name] for name in columns])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        sessions.start_session_stream(spark, src, out, ckpt).awaitTermination()
        found.append(sorted((r["started_at"].hour, r["ended_at"].hour, r["requests"])
                            for r in sessions.staff_sessions(spark, out).collect()))
    assert found == [[(0, 0, 1), (10, 10, 1), (18, 18, 1)], [(0, 10, 3), (18, 18, 1)], [(0, 10, 3), (18, 18, 1)]]
    assert [r["request_id"] for r in sessions.late_requests(spark, out).collect()] == [5]
