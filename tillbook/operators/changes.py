"""Building blocks for bulk changes driven by request tables.

A one-row write of the back office becomes a bulk operator: a table of requests in, new
versions of the changed tables plus a per-request result and a ``rejects`` table out.
Requests are applied in (received_at, request_id) order; "the last accepted request wins"
is a ``max_by`` over that order, "the first one wins" a minimum of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ids import hour_bucket, ordered_rank

ORDER_COLS = ("received_at", "request_id")


@dataclass
class ChangeSet:
    """Outcome of one bulk operator.

    ``result`` has one row per request (the operator's report), ``changed`` holds the new
    full version of every table the batch changed, and ``rejects`` lists
    (request_id, line_no, reason) for refused requests.
    """

    result: DataFrame
    changed: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    # New rows only, for tables that a batch just appends to (orders, lines, logs).
    appended: dict[str, DataFrame] = field(default_factory=dict)


def first_failing(checks: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when every check passes."""
    expr = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLS])


def rejects_of(df: DataFrame, reason: str = "reason", line_no: str | None = None) -> DataFrame:
    line = F.col(line_no).cast("int") if line_no else F.lit(None).cast("int")
    return (df.filter(F.col(reason).isNotNull())
            .select("request_id", line.alias("line_no"), F.col(reason).alias("reason")))


def last_wins(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the latest row in request order (a partial + final agg)."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), order_key())
    return df.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def first_of_key(df: DataFrame, keys: Sequence[str], flag: str = "is_first") -> DataFrame:
    """Mark the earliest row of each key in request order; a key occurs once in a request.

    The earliest request of a key is a minimum that tasks take before the shuffle, and the
    join back is on key and request, so a key that most requests share burdens no task.
    Rows with a NULL key are never first.
    """
    first = (df.groupBy(*keys).agg(F.min(order_key()).alias("_first"))
             .select(*keys, F.col("_first.request_id").alias("request_id"), F.lit(True).alias(flag)))
    return (df.join(first, [*keys, "request_id"], "left")
            .withColumn(flag, F.coalesce(flag, F.lit(False))))


def new_ids(df: DataFrame, existing: DataFrame, id_col: str, out_col: str,
            order: Sequence[str] = ORDER_COLS, bucket: Column | None = None) -> DataFrame:
    """Give rows ids after the table's current maximum, in request order.

    Numbering is per hour bucket plus offsets (no single-task window); the maximum id is a
    one-row aggregate broadcast to every task.
    """
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_base"))
    ranked = ordered_rank(df, [F.col(c) for c in order],
                          bucket if bucket is not None else hour_bucket(order[0]),
                          rank_col="_rank")
    return (ranked.crossJoin(F.broadcast(base))
            .withColumn(out_col, (F.col("_base") + F.col("_rank")).cast("long"))
            .drop("_base", "_rank"))


def apply_updates(table: DataFrame, updates: DataFrame, key: str, values: Sequence[str],
                  table_key: str = "id") -> DataFrame:
    """Overwrite ``values`` of the rows whose key has an update; other rows are unchanged."""
    upd = updates.select(F.col(key).alias("_k"), F.lit(True).alias("_hit"),
                         *[F.col(v).alias(f"_u_{v}") for v in values])
    joined = table.join(upd, table[table_key] == upd["_k"], "left")
    cols = []
    for c in table.columns:
        if c in values:
            cols.append(F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(table[c]).alias(c))
        else:
            cols.append(table[c])
    return joined.select(*cols)
