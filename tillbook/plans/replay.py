"""Apply a whole request log to the stored tables and publish the result as one version.

Each request kind has its bulk operator; the replay chains them, each seeing the tables
left by the ones before, and publishes every changed table plus all rejects together.
Kinds run in a fixed stage order within a window of the log (master data, then stock in,
sales, status changes, removals), so a product created in a window can be received,
sold and deleted later in that same window. For a finer interleaving pass consecutive
``windows`` of received time; each window is applied in turn. What a kind changes is
stored before the next one runs, so the lineage (and the plan the driver analyses) stays
one step long however many steps run. Tables that only grow are never written again: their new
rows are stored and published beside the old ones.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import ts_lit
from tillbook.operators import checkout, masterdata, movements
from tillbook.operators.changes import ChangeSet
from tillbook.schemas import STORED_TABLES
from tillbook.session import materialize
from tillbook.sources import publish
from tillbook.sources.requests import RequestLog, collapse_redeliveries
from tillbook.sources.tables import Tables, table_path

# Kinds of requests that are parsed or applied at the same time; most are too few to keep a cluster busy.
SIDE_BY_SIDE = 4


def _at(op: Callable) -> Callable:
    """Adapt an operator that also takes the clock."""
    return lambda t, log, as_of: op(t, log, as_of)


def _plain(op: Callable) -> Callable:
    return lambda t, log, as_of: op(t, log)


# (kind, operator) in the order they are applied within a window. Lists of one step work on
# different tables, so they run side by side.
STEPS: Sequence[Sequence[Sequence[tuple[str, Callable[[Tables, RequestLog, datetime], ChangeSet]]]]] = (
    ((("shop_new", _plain(masterdata.load_shops)),
      ("shop_update", _plain(masterdata.update_shops))),
     (("user_new", _plain(masterdata.load_users)),
      ("staff_update", _plain(masterdata.update_staff))),
     (("customer_new", _plain(masterdata.load_customers)),
      ("customer_resolve", _plain(masterdata.resolve_customers))),
     (("product_new", _plain(masterdata.load_products)),
      ("product_update", _plain(masterdata.update_products)))),
    ((("stock_receipt", _plain(movements.receive_stock)),
      ("restock", _plain(movements.restock_upsert)),
      ("warehouse_lot", _plain(movements.append_warehouse_lots)),
      ("dated_lot", _plain(movements.append_dated_lots)),
      ("assortment", _plain(movements.seed_assortment)),
      ("lot_count", _plain(movements.set_lot_quantity)),
      ("checkout", _at(checkout.checkout_warehouse)),
      ("staff_checkout", _at(checkout.checkout_shop))),),
    ((("stock_out", _at(checkout.stock_out)),
      ("lot_delete", _plain(movements.delete_empty_lots)),
      ("product_delete", _plain(masterdata.delete_products))),
     (("order_status", _plain(movements.set_order_status)),
      ("staff_delete", _plain(masterdata.delete_staff)))),
)


@dataclass
class ReplayOutcome:
    tables: Tables
    rejects: DataFrame
    summary: DataFrame
    version: int | None


def _apply(tables: Tables, log: RequestLog, as_of: datetime, kinds: Sequence) -> tuple[dict, dict, list]:
    """Apply kinds one after the other: (changed tables, new rows of tables only appended to, outcomes).

    A table that a kind only appends to is not written again, just its new rows.
    """
    changed, added, outcomes = {}, {}, []
    for kind, op in kinds:
        cs = op(tables, log, as_of)
        for name, df in cs.changed.items():
            if name in cs.appended:
                rows = materialize(cs.appended[name])
                added.setdefault(name, []).append(rows)
                changed[name] = tables[name].unionByName(rows)
            else:
                added[name] = [None]
                changed[name] = materialize(df)
        tables = tables.replace(**changed)
        outcomes.append((kind, cs))
    return changed, added, outcomes


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def _summary(kind: str, result: DataFrame) -> DataFrame:
    """Requests of a kind, and how many were accepted."""
    accepted = F.col("accepted") if "accepted" in result.columns else F.lit(True)
    seen = result.select("request_id", accepted.alias("accepted")).distinct()
    return seen.agg(F.count_distinct("request_id").alias("requests"),
                    F.count_distinct(F.when(F.col("accepted"), F.col("request_id"))).alias("accepted")).select(
        F.lit(kind).alias("kind"), "requests", "accepted")


def replay_request_log(spark: SparkSession, location: str, as_of: datetime,
                       root: str | None = None,
                       windows: Sequence[tuple[datetime, datetime]] | None = None) -> ReplayOutcome:
    """Apply the log at ``location`` to its tables; publish under ``root`` when given."""
    tables = Tables.read(spark, location)
    # Each kind reads only its own requests.
    requests = materialize(collapse_redeliveries(tables.api_request), partition_by="kind")
    added: dict[str, list[DataFrame | None]] = {}
    rejects, summaries = [], []
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        for low, high in (windows or [(None, None)]):
            part = requests
            if low is not None:
                part = part.filter(F.col("received_at") >= ts_lit(low))
            if high is not None:
                part = part.filter(F.col("received_at") < ts_lit(high))
            log = RequestLog(part, collapsed=True)
            list(pool.map(log.parsed, [kind for step in STEPS for kinds in step for kind, _ in kinds]))
            for step in STEPS:
                done = list(pool.map(functools.partial(_apply, tables, log, as_of), step))
                for changed, new_rows, outcomes in done:
                    tables = tables.replace(**changed)
                    for name, rows in new_rows.items():
                        added.setdefault(name, []).extend(rows)
                    summaries.extend(_summary(kind, cs.result) for kind, cs in outcomes)
                    rejects.extend(cs.rejects.select(F.lit(kind).alias("kind"), "request_id", "line_no", "reason")
                                   for kind, cs in outcomes if cs.rejects is not None)
    all_rejects = materialize(_union(rejects))
    summary = materialize(_union(summaries).groupBy("kind").agg(
        F.sum("requests").cast("long").alias("requests"), F.sum("accepted").cast("long").alias("accepted")))
    version = None
    if root is not None:
        appended = {name: _union(rows) for name, rows in added.items() if name in STORED_TABLES and None not in rows}
        changed = {name: tables[name] for name in sorted(added) if name not in appended}
        changed["request_rejects"] = all_rejects
        base = {name: [table_path(location, name)] for name in STORED_TABLES if name not in changed}
        version = publish.write_tables(spark, root, changed, base, appended)
    return ReplayOutcome(tables, all_rejects, summary, version)
