"""Request parsing against a plain-Python reading of the same bodies."""

from __future__ import annotations

import json
import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tillbook.sources.requests import ITEM_KINDS, KIND_FIELDS, read_requests
from tillbook.sources.tables import Tables

INT = re.compile(r"-?[0-9]+")
NUM = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def _ok(v, kind) -> bool:
    if v is None or v == "":
        return True
    if kind in ("items", "int_list"):
        return False
    if kind == "str":
        return True
    t = _text(v)
    if kind == "int":
        return INT.fullmatch(t) is not None
    if kind in ("money", "weight", "num"):
        return NUM.fullmatch(t) is not None
    if kind == "date":
        try:
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t)) and date.fromisoformat(t)
        except ValueError:
            return False
    raise ValueError(kind)


def python_parse(kind: str, body: str):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return False, None
    if not isinstance(doc, dict):
        return False, None
    n_items = None
    for name, ftype in KIND_FIELDS.get(kind, {}).items():
        v = doc.get(name)
        if ftype == "items":
            if v is None:
                continue
            if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
                return False, None
            for e in v:
                for f, ft in ITEM_KINDS[kind].items():
                    if not _ok(e.get(f), ft):
                        return False, None
            n_items = len(v)
        elif ftype == "int_list":
            if v is None:
                continue
            if not isinstance(v, list) or not all(INT.fullmatch(_text(e)) for e in v):
                return False, None
        elif not _ok(v, ftype):
            return False, None
    return True, n_items


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsed_flags_match_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = pq.read_table(os.path.join(root, "api_request.parquet")).to_pylist()
    want = {}
    for r in raw:
        ok, n = python_parse(r["kind"], r["body"])
        want[r["request_id"]] = (ok, n if (ok and r["kind"] in ITEM_KINDS) else None)
    got = {r["request_id"]: (r["parsed"], r["n_items"])
           for r in read_requests(Tables.read(spark, root)).summary().collect()}
    assert got == want


def test_numbers_sent_as_text_read_as_numbers(spark):
    # Made-up bodies: a quantity sent as text, a truncated body and a float id.
    rows = [(1, 7, "stock_out", '{"product_id":"5","warehouse_id":2,"quantity":"3"}'),
            (2, 7, "stock_out", '{"product_id":5,"warehouse_id":2,"quan'),
            (3, 7, "stock_out", '{"product_id":5.5,"warehouse_id":2,"quantity":1}')]
    df = spark.createDataFrame(
        [(a, b, c, None, None, d) for a, b, c, d in rows],
        "request_id long, user_id long, kind string, sent_at timestamp_ntz, "
        "received_at timestamp_ntz, body string")
    t = Tables(spark, {"api_request": df})
    log = read_requests(t)
    parsed = {r["request_id"]: r for r in log.kind("stock_out", parsed_only=False).collect()}
    assert parsed[1]["parsed"] and parsed[1]["product_id"] == 5 and parsed[1]["quantity"] == 3
    assert not parsed[2]["parsed"] and not parsed[3]["parsed"]
