"""The whole-log replay publishes one readable version whose rejects match its summary."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from tillbook.plans.replay import replay_request_log
from tillbook.sources import publish

AS_OF = datetime(2026, 6, 30, 12, 0, 0)


def test_replay_publishes_tables_and_rejects(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "replay")
    out = replay_request_log(spark, sf0001, AS_OF, root=root)
    assert out.version == 1
    published = publish.read_published(spark, root)
    summary = {r["kind"]: (r["requests"], r["accepted"]) for r in out.summary.collect()}
    rejected = {r["kind"]: r["n"] for r in published["request_rejects"]
                .groupBy("kind").agg(F.countDistinct("request_id").alias("n")).collect()}
    for kind, (requests, accepted) in summary.items():
        assert rejected.get(kind, 0) == requests - accepted, kind
    # New orders from both checkouts were appended after the stored ones.
    stored = spark.read.parquet(os.path.join(sf0001, "shop_order.parquet")).count()
    accepted_orders = summary["checkout"][1] + summary["staff_checkout"][1]
    assert published.shop_order.count() == stored + accepted_orders
    # Order lines only grow: the stored ones stay where they are, beside the new ones.
    paths = publish.read_manifest(spark, root, 1)["order_line"]
    assert os.path.join(sf0001, "order_line.parquet") in paths and len(paths) == 2
    old_lines = spark.read.parquet(os.path.join(sf0001, "order_line.parquet")).count()
    assert published.order_line.count() == out.tables.order_line.count() > old_lines
