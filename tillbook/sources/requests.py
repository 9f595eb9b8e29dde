"""The raw request log: collapse redeliveries, parse JSON bodies into typed tables per kind.

Bodies are parsed with ``from_json`` against a schema whose scalar fields are all strings,
so a number sent as text ("4") and a number sent as a number (4) read the same, and the
type of every present field can be checked with a pattern before it is cast. A body is
*parsed* when it is a JSON object whose present fields have their kind's types; missing
fields are NULL. Empty, truncated or non-object bodies are quarantined. Everything is
column expressions, parsed only for the rows of each kind.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructField, StructType

from tillbook.schemas import MONEY, WEIGHT
from tillbook.session import materialize
from tillbook.sources.tables import Tables

# Field types of request bodies.
INT, MONEY_T, WEIGHT_T, NUM, DATE, STR, ITEMS, INT_LIST = (
    "int", "money", "weight", "num", "date", "str", "items", "int_list")

ITEM_FIELDS = {"product_id": INT, "product_code": STR, "product_name": STR, "quantity": INT,
               "price": MONEY_T, "expiry_date": DATE}
STAFF_ITEM_FIELDS = {**ITEM_FIELDS, "category_id": INT}
RECEIPT_FIELDS = {"product_id": INT, "image_id": INT, "category_id": INT, "warehouse_id": INT,
                  "quantity": INT, "expiry_date": DATE}
SHOP_FIELDS = {"name": STR, "province": STR, "district": STR, "ward": STR,
               "address_detail": STR, "phone": STR, "status": STR}
PRODUCT_FIELDS = {"name": STR, "description": STR, "price": MONEY_T, "sale_price": MONEY_T,
                  "weight": WEIGHT_T, "unit": STR}

KIND_FIELDS: dict[str, dict[str, str]] = {
    "checkout": {"customer_id": INT, "shop_id": INT, "warehouse_id": INT,
                 "payment_method": STR, "total": MONEY_T, "items": ITEMS},
    "staff_checkout": {"customer_id": INT, "payment_method": STR, "total": MONEY_T,
                       "items": ITEMS},
    "stock_out": {"product_id": INT, "warehouse_id": INT, "quantity": INT, "reason": STR},
    "stock_receipt": RECEIPT_FIELDS,
    "restock": RECEIPT_FIELDS,
    "warehouse_lot": RECEIPT_FIELDS,
    "dated_lot": RECEIPT_FIELDS,
    "assortment": {"warehouse_id": INT, "product_ids": INT_LIST, "category_ids": INT_LIST},
    "order_status": {"order_id": INT, "status": STR},
    # A counted quantity is read as any number, so that a fraction is rejected by the
    # stock count itself rather than making the whole body unreadable.
    "lot_count": {"id": INT, "quantity": NUM},
    "lot_delete": {"id": INT},
    "customer_new": {"name": STR, "phone": STR},
    "customer_resolve": {"name": STR, "phone": STR},
    "shop_new": SHOP_FIELDS,
    "shop_update": {"id": INT, **SHOP_FIELDS},
    "product_new": {**PRODUCT_FIELDS, "image": STR},
    "product_update": {"id": INT, **PRODUCT_FIELDS},
    "product_delete": {"id": INT},
    "user_new": {"name": STR, "phone": STR, "role": STR, "shop_id": INT},
    "staff_update": {"id": INT, "name": STR, "phone": STR, "shop_id": INT},
    "staff_delete": {"id": INT},
}

ITEM_KINDS = {"checkout": ITEM_FIELDS, "staff_checkout": STAFF_ITEM_FIELDS}

_INT_RE = r"\A-?[0-9]+\z"
_NUM_RE = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUM_TYPE = DecimalType(38, 6)


def _raw_schema(fields: dict[str, str]) -> StructType:
    out = []
    for name, kind in fields.items():
        if kind == ITEMS or kind == INT_LIST:
            out.append(StructField(name, ArrayType(StringType()), True))
        else:
            out.append(StructField(name, StringType(), True))
    return StructType(out)


def _blank(raw: Column) -> Column:
    return raw.isNull() | (raw == F.lit(""))


def _type_ok(raw: Column, kind: str) -> Column:
    """True when a raw (string) value is absent or has the field's type."""
    if kind == STR:
        return F.lit(True)
    if kind == INT:
        return _blank(raw) | raw.rlike(_INT_RE)
    if kind in (MONEY_T, WEIGHT_T, NUM):
        return _blank(raw) | raw.rlike(_NUM_RE)
    if kind == DATE:
        return _blank(raw) | (raw.rlike(_DATE_RE)
                              & F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).isNotNull())
    raise ValueError(kind)


def _typed(raw: Column, kind: str) -> Column:
    """Cast a checked raw value; blank values become NULL."""
    value = F.when(~_blank(raw), raw)
    if kind == STR:
        return raw
    if kind == INT:
        return value.try_cast("bigint")
    if kind == MONEY_T:
        return value.try_cast("decimal(38,6)").try_cast(MONEY)
    if kind == WEIGHT_T:
        return value.try_cast("decimal(38,6)").try_cast(WEIGHT)
    if kind == NUM:
        return value.try_cast("decimal(38,6)")
    if kind == DATE:
        return F.to_date(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")))
    raise ValueError(kind)


def _struct_ok(raw_struct: Column, fields: dict[str, str]) -> Column:
    ok = F.lit(True)
    for name, kind in fields.items():
        ok = ok & _type_ok(raw_struct[name], kind)
    return ok


def _items(raw_items: Column, fields: dict[str, str]) -> tuple[Column, Column]:
    """(type check, typed array<struct>) for a list of item objects."""
    schema = _raw_schema(fields)
    is_object = F.forall(raw_items, lambda e: e.startswith("{"))
    parsed = F.transform(raw_items, lambda e: F.from_json(e, schema))
    fields_ok = F.forall(parsed, lambda s: _struct_ok(s, fields))
    ok = raw_items.isNull() | (is_object & fields_ok)
    typed = F.transform(parsed, lambda s: F.struct(
        *[_typed(s[name], kind).alias(name) for name, kind in fields.items()]))
    return ok, typed


def _int_list(raw_list: Column) -> tuple[Column, Column]:
    ok = raw_list.isNull() | F.forall(raw_list, lambda e: e.rlike(_INT_RE))
    typed = F.transform(raw_list, lambda e: e.try_cast("bigint"))
    return ok, typed


def collapse_redeliveries(api_request: DataFrame) -> DataFrame:
    """One row per request_id; redeliveries are exact copies, so any copy stands for all."""
    return api_request.dropDuplicates(["request_id"])


def is_json_object(body: Column) -> Column:
    """True for a complete JSON object (json_object_keys is NULL for anything else)."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def _checks_and_values(kind: str, raw: Column) -> tuple[Column, list[tuple[str, Column]]]:
    """(parsed flag, typed field columns) for one kind, from the raw string struct."""
    fields = KIND_FIELDS[kind]
    ok = F.lit(True)
    typed_cols = []
    for name, ftype in fields.items():
        rc = raw[name]
        if ftype == ITEMS:
            check, typed = _items(rc, ITEM_KINDS[kind])
        elif ftype == INT_LIST:
            check, typed = _int_list(rc)
        else:
            check, typed = _type_ok(rc, ftype), _typed(rc, ftype)
        if ftype in (ITEMS, INT_LIST):
            # A value that is no list reads as NULL, like a missing one; only the latter is fine.
            check = check & (rc.isNotNull() | F.get_json_object("body", f"$.{name}").isNull())
        ok = ok & F.coalesce(check, F.lit(False))
        typed_cols.append((name, typed))
    return ok, typed_cols


def parse_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Typed requests of one kind: header columns, ``parsed``, and one column per field.

    Unparsed rows keep NULL fields. Checkout kinds carry ``items`` as
    array<struct<...>> in body order.
    """
    rows = requests.filter(F.col("kind") == F.lit(kind))
    rows = rows.withColumn("_raw", F.from_json(F.col("body"), _raw_schema(KIND_FIELDS[kind])))
    ok, typed_cols = _checks_and_values(kind, F.col("_raw"))
    rows = rows.withColumn("parsed", is_json_object(F.col("body")) & ok)
    return rows.select("request_id", "user_id", "kind", "sent_at", "received_at", "parsed",
                       *[F.when(F.col("parsed"), typed).alias(name) for name, typed in typed_cols])


def parsed_flags(requests: DataFrame) -> DataFrame:
    """``parsed`` and ``n_items`` for every request in one pass (one branch per kind)."""
    parsed, n_items = None, None
    for kind in KIND_FIELDS:
        raw = F.from_json(F.col("body"), _raw_schema(KIND_FIELDS[kind]))
        ok, _ = _checks_and_values(kind, raw)
        is_kind = F.col("kind") == F.lit(kind)
        parsed = F.when(is_kind, ok) if parsed is None else parsed.when(is_kind, ok)
        if kind in ITEM_KINDS:
            size = F.size(raw["items"])
            n_items = (F.when(is_kind, size) if n_items is None else n_items.when(is_kind, size))
    parsed = is_json_object(F.col("body")) & parsed.otherwise(F.lit(True))
    return requests.select("request_id", "user_id", "kind", "sent_at", "received_at",
                           parsed.alias("parsed"),
                           F.when(parsed, n_items.otherwise(F.lit(None))).cast("int")
                           .alias("n_items"))


def item_rows(requests: DataFrame, kind: str) -> DataFrame:
    """One row per item of parsed checkout requests, with the request's columns and line_no from 1."""
    header = [c for c in requests.columns if c != "items"]
    exploded = requests.select(*header, F.posexplode("items").alias("_pos", "_item"))
    return exploded.select(*header, (F.col("_pos") + 1).cast("int").alias("line_no"),
                           *[F.col("_item")[f].alias(f) for f in ITEM_KINDS[kind]])


@dataclass
class RequestLog:
    """The request log and typed views of it (each kind is parsed once per log).

    ``requests`` may still hold redelivered copies: every view filters its kind first and
    then collapses copies, so only that kind's rows are shuffled. With ``collapsed`` there are
    no copies, and nothing is shuffled.
    """

    requests: DataFrame
    collapsed: bool = False
    _parsed: dict = field(default_factory=dict, repr=False)

    def parsed(self, kind: str) -> DataFrame:
        """All requests of one kind with ``parsed`` and typed fields.

        Parsing JSON is the costly step, and operators derive several tables from one
        kind, so the parsed rows are checkpointed once and every view reads that copy.
        """
        if kind not in self._parsed:
            rows = self.requests.filter(F.col("kind") == F.lit(kind))
            rows = rows if self.collapsed else collapse_redeliveries(rows)
            self._parsed[kind] = materialize(parse_kind(rows, kind))
        return self._parsed[kind]

    def kind(self, kind: str, parsed_only: bool = True) -> DataFrame:
        df = self.parsed(kind)
        return df.filter(F.col("parsed")).drop("parsed") if parsed_only else df

    def items(self, kind: str) -> DataFrame:
        """Parsed checkout requests exploded to one row per item, line_no from 1."""
        key = f"{kind}#items"
        if key in self._parsed:
            return self._parsed[key]
        self._parsed[key] = item_rows(self.kind(kind), kind)
        return self._parsed[key]

    def summary(self) -> DataFrame:
        """One row per request: parsed flag, item count for checkouts, lateness.

        Copies are collapsed after parsing, so that no body is shuffled.
        """
        late = F.floor(F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")) / 1_000_000)
        return (collapse_redeliveries(parsed_flags(self.requests))
                .select("request_id", "user_id", "kind", "received_at", "parsed", "n_items",
                        late.cast("long").alias("late_seconds")))

    def quarantine(self) -> DataFrame:
        """Requests whose body could not be parsed, with the raw body kept for inspection."""
        s = self.summary().filter(~F.col("parsed")).select("request_id")
        return collapse_redeliveries(self.requests).join(s, "request_id", "left_semi")


def read_requests(t: Tables) -> RequestLog:
    return RequestLog(t.api_request)


# DuckDB reading of the same log, used as reference SQL for the request operators -----------

def _duck_field(name: str, ftype: str, doc: str = "j") -> tuple[str, str]:
    """(type check, typed value) SQL for one scalar field of the JSON value ``doc``."""
    v = f"json_extract({doc}, '$.\"{name}\"')"
    t = f"json_type({v})"
    s = f"json_extract_string({doc}, '$.\"{name}\"')"
    blank = f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND {s} = ''))"
    if ftype == STR:
        return "TRUE", s
    if ftype == INT:
        ok = (f"({blank} OR {t} IN ('UBIGINT', 'BIGINT') OR "
              f"({t} = 'VARCHAR' AND regexp_full_match({s}, '-?[0-9]+')))")
        return ok, f"CASE WHEN NOT {blank} THEN TRY_CAST({s} AS BIGINT) END"
    if ftype in (MONEY_T, WEIGHT_T, NUM):
        ok = (f"({blank} OR {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ({t} = 'VARCHAR' AND "
              f"regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')))")
        scale = {MONEY_T: "DECIMAL(18,2)", WEIGHT_T: "DECIMAL(10,2)", NUM: "DECIMAL(38,6)"}[ftype]
        return ok, f"CASE WHEN NOT {blank} THEN TRY_CAST(TRY_CAST({s} AS DECIMAL(38,6)) AS {scale}) END"
    if ftype == DATE:
        ok = (f"({blank} OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              f"AND TRY_CAST({s} AS DATE) IS NOT NULL))")
        return ok, f"CASE WHEN NOT {blank} THEN TRY_CAST({s} AS DATE) END"
    raise ValueError(f"{ftype} has no SQL reading")


def duckdb_kind_sql(kind: str) -> str:
    """SELECT of parsed requests of one kind: header columns plus typed scalar fields.

    For checkout kinds the raw JSON ``j`` and ``n_items`` are kept for
    :func:`duckdb_items_sql`.
    """
    fields = KIND_FIELDS[kind]
    checks, values = [], []
    for name, ftype in fields.items():
        if ftype == ITEMS:
            item_checks = " AND ".join(_duck_field(f, ft, "e")[0]
                                       for f, ft in ITEM_KINDS[kind].items())
            a = "json_type(json_extract(j, '$.items'))"
            checks.append(
                f"({a} IS NULL OR {a} = 'NULL' OR ({a} = 'ARRAY' AND coalesce(list_bool_and("
                f"list_transform(json_extract(j, '$.items[*]'), lambda e: json_type(e) = 'OBJECT' "
                f"AND {item_checks})), TRUE)))")
            values.append("j")
            values.append("json_array_length(j, '$.items') AS n_items")
            continue
        if ftype == INT_LIST:
            a = f"json_type(json_extract(j, '$.\"{name}\"'))"
            checks.append(
                f"({a} IS NULL OR {a} = 'NULL' OR ({a} = 'ARRAY' AND coalesce(list_bool_and("
                f"list_transform(json_extract(j, '$.\"{name}\"[*]'), lambda e: "
                f"json_type(e) IN ('UBIGINT', 'BIGINT') OR (json_type(e) = 'VARCHAR' AND "
                f"regexp_full_match(json_extract_string(e, '$'), '-?[0-9]+')))), TRUE)))")
            values.append(f"json_array_length(j, '$.\"{name}\"') AS \"n_{name}\"")
            values.append(f"list_transform(json_extract(j, '$.\"{name}\"[*]'), lambda e: "
                          f"TRY_CAST(json_extract_string(e, '$') AS BIGINT)) AS \"{name}\"")
            continue
        ok, val = _duck_field(name, ftype)
        checks.append(ok)
        values.append(f"{val} AS \"{name}\"")
    return (
        "SELECT request_id, user_id, received_at, " + ", ".join(values) + " FROM ("
        "SELECT *, TRY_CAST(body AS JSON) AS j FROM (SELECT DISTINCT * FROM api_request "
        f"WHERE kind = '{kind}')) WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND "
        + " AND ".join(checks))


def duckdb_items_sql(kind: str) -> str:
    """SELECT of the items of parsed checkout requests, one row per item with line_no."""
    header = [n for n, ft in KIND_FIELDS[kind].items() if ft != ITEMS]
    item_values = []
    for name, ftype in ITEM_KINDS[kind].items():
        item_values.append(f"{_duck_field(name, ftype, 'e')[1]} AS \"{name}\"")
    cols = ", ".join(f'"{h}"' for h in header)
    return (
        f"SELECT request_id, user_id, received_at, {cols}, line_no, "
        + ", ".join(item_values) + " FROM ("
        f"SELECT request_id, user_id, received_at, {cols}, i + 1 AS line_no, "
        "json_extract(j, '$.items[' || i || ']') AS e FROM ("
        f"SELECT *, unnest(range(coalesce(n_items, 0)::BIGINT)) AS i FROM ({duckdb_kind_sql(kind)})))")


def _duckdb_summary_sql() -> str:
    parsed = " UNION ALL ".join(
        f"SELECT request_id, {'n_items' if kind in ITEM_KINDS else 'NULL'} AS n_items "
        f"FROM ({duckdb_kind_sql(kind)})" for kind in KIND_FIELDS)
    return (
        "WITH r AS (SELECT DISTINCT request_id, user_id, kind, sent_at, received_at "
        "FROM api_request), p AS (" + parsed + ") "
        "SELECT r.request_id, r.user_id, r.kind, r.received_at, p.request_id IS NOT NULL AS parsed, "
        "p.n_items::INTEGER AS n_items, "
        "((epoch_us(r.received_at) - epoch_us(r.sent_at)) // 1000000)::BIGINT AS late_seconds "
        "FROM r LEFT JOIN p ON p.request_id = r.request_id")


# Reference SQL for the request summary (parsed flag, item count, lateness).
REQUEST_SUMMARY_SQL = _duckdb_summary_sql()
