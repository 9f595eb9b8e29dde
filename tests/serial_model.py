"""Plain one-request-at-a-time models of the checkouts and the write-off.

They walk the requests in (received_at, request_id) order over a Python copy of the lots,
exactly as a single clerk would, and are the brute-force reference for the batch operators.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

PAYMENTS = ("tiền mặt", "chuyển khoản")


def _blank_id(v) -> bool:
    return v is None or v == 0


def _blank(v) -> bool:
    return v is None or v == ""


def first_ok(as_of: datetime) -> date:
    d = as_of.date()
    return d if as_of == datetime.combine(d, datetime.min.time()) else d + timedelta(days=1)


class Lots:
    def __init__(self, rows):
        self.rows = {r["id"]: dict(r) for r in rows}
        self.by_ps = defaultdict(list)
        self.by_pw = defaultdict(list)
        for r in self.rows.values():
            self.by_ps[(r["product_id"], r["shop_id"])].append(r["id"])
            self.by_pw[(r["product_id"], r["warehouse_id"])].append(r["id"])

    def quantities(self) -> dict[int, int]:
        return {i: r["quantity"] for i, r in self.rows.items()}


def warehouse_checkout(requests, lots: Lots, next_order_id: int, as_of: datetime):
    ok_date = first_ok(as_of)
    out = {}
    for req in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        rid = req["request_id"]
        items = req["items"] or []
        if _blank_id(req["user_id"]):
            out[rid] = (False, "no_user", None, None); continue
        if (_blank_id(req["customer_id"]) or _blank_id(req["shop_id"])
                or _blank_id(req["warehouse_id"]) or not items):
            out[rid] = (False, "missing_field", None, None); continue
        if req["payment_method"] not in PAYMENTS:
            out[rid] = (False, "bad_payment", None, None); continue
        kept = []
        for it in items:
            ids = [i for i in lots.by_ps[(it["product_id"], req["shop_id"])]
                   if lots.rows[i]["warehouse_id"] == req["warehouse_id"]]
            if not ids:
                continue
            avail = sum(lots.rows[i]["quantity"] for i in ids
                        if lots.rows[i]["expiry_date"] is None
                        or lots.rows[i]["expiry_date"] >= ok_date)
            q = it["quantity"]
            if q is not None and q > avail:
                continue
            if it["price"] is None or it["price"] <= 0:
                continue
            kept.append(it)
        if not kept:
            out[rid] = (False, "no_valid_items", None, None); continue
        trial = {}
        short = False
        for it in kept:
            need = it["quantity"] if it["quantity"] and it["quantity"] > 0 else 0
            ids = [i for i in lots.by_ps[(it["product_id"], req["shop_id"])]
                   if lots.rows[i]["warehouse_id"] == req["warehouse_id"]
                   and (lots.rows[i]["expiry_date"] is None
                        or lots.rows[i]["expiry_date"] >= ok_date)]
            ids.sort(key=lambda i: (lots.rows[i]["expiry_date"] is None,
                                    lots.rows[i]["expiry_date"] or date.max, i))
            for i in ids:
                cur = trial.get(i, lots.rows[i]["quantity"])
                if need <= 0:
                    break
                if cur <= 0:
                    continue
                take = min(need, cur)
                trial[i] = cur - take
                need -= take
            if need > 0:
                short = True
                break
        if short:
            out[rid] = (False, "shortfall", None, None); continue
        for i, v in trial.items():
            lots.rows[i]["quantity"] = v
        next_order_id += 1
        sub = sum((Decimal(it["price"]) * it["quantity"] for it in kept
                   if it["quantity"] is not None), Decimal(0))
        tax = (sub * Decimal("0.08")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        total = req["total"]
        if (total is None or abs(sub - Decimal(total)) <= Decimal("0.01")) and abs(tax) <= Decimal("0.01"):
            tax_out, total_out = Decimal(0), Decimal(0)
        else:
            tax_out, total_out = tax, sub + tax
        out[rid] = (True, None, next_order_id, (len(kept), total_out, tax_out))
    return out


def shop_checkout(requests, lots: Lots, users, customers, stored_per_shop, next_order_id,
                  as_of: datetime, policy: str = "each_lot"):
    ok_date = first_ok(as_of)
    per_shop = defaultdict(int, stored_per_shop)
    out = {}
    for req in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        rid = req["request_id"]
        items = req["items"] or []
        if _blank_id(req["user_id"]) or _blank_id(req["customer_id"]) or not items:
            out[rid] = (False, "missing_field", None); continue
        if req["payment_method"] not in PAYMENTS:
            out[rid] = (False, "bad_payment", None); continue
        shop = users.get(req["user_id"])
        if shop is None:
            out[rid] = (False, "no_shop", None); continue
        if req["customer_id"] not in customers:
            out[rid] = (False, "unknown_customer", None); continue
        reason = None
        for it in sorted(items, key=lambda x: x["line_no"]):
            q, p = it["quantity"], it["price"]
            if (_blank_id(it["product_id"]) or _blank(it["product_code"])
                    or _blank(it["product_name"]) or q is None or q < 1 or p is None or p <= 0):
                reason = "bad_line"; break
            if it["expiry_date"] is not None and it["expiry_date"] < as_of.date():
                reason = "expired"; break
            avail = sum(lots.rows[i]["quantity"] for i in lots.by_ps[(it["product_id"], shop)]
                        if lots.rows[i]["expiry_date"] is None
                        or lots.rows[i]["expiry_date"] >= ok_date
                        or lots.rows[i]["expiry_date"] == it["expiry_date"])
            if q > avail:
                reason = "insufficient"; break
        if reason:
            out[rid] = (False, reason, None); continue
        for it in sorted(items, key=lambda x: x["line_no"]):
            ids = [i for i in lots.by_ps[(it["product_id"], shop)]
                   if lots.rows[i]["expiry_date"] is None
                   or lots.rows[i]["expiry_date"] >= ok_date
                   or lots.rows[i]["expiry_date"] == it["expiry_date"]]
            if policy == "each_lot":
                for i in ids:
                    lots.rows[i]["quantity"] -= it["quantity"]
                continue
            need = it["quantity"]
            for i in sorted(ids, key=lambda i: (lots.rows[i]["expiry_date"] is None,
                                                lots.rows[i]["expiry_date"] or date.max, i)):
                take = min(need, max(lots.rows[i]["quantity"], 0))
                lots.rows[i]["quantity"] -= take
                need -= take
                if need == 0:
                    break
        next_order_id += 1
        per_shop[shop] += 1
        out[rid] = (True, None, next_order_id, f"ORD{shop}-{per_shop[shop]:04d}")
    return out


def write_off(requests, lots: Lots, products, warehouses, users, as_of: datetime,
              policy: str = "each_lot"):
    out = {}
    n = 0
    for req in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        rid, q = req["request_id"], req["quantity"]
        if _blank_id(req["product_id"]) or _blank_id(req["warehouse_id"]) or q is None or q <= 0:
            out[rid] = (False, "missing_field", None); continue
        if req["product_id"] not in products:
            out[rid] = (False, "unknown_product", None); continue
        if req["warehouse_id"] not in warehouses:
            out[rid] = (False, "unknown_warehouse", None); continue
        if req["user_id"] not in users:
            out[rid] = (False, "unknown_user", None); continue
        ids = [i for i in lots.by_pw[(req["product_id"], req["warehouse_id"])]
               if lots.rows[i]["quantity"] > 0
               and (lots.rows[i]["expiry_date"] is None or lots.rows[i]["expiry_date"] >= as_of.date())]
        if q > sum(lots.rows[i]["quantity"] for i in ids):
            out[rid] = (False, "insufficient", None); continue
        if policy == "each_lot":
            for i in ids:
                lots.rows[i]["quantity"] -= q
        else:
            need = q
            for i in sorted(ids, key=lambda i: (lots.rows[i]["expiry_date"] is None,
                                                lots.rows[i]["expiry_date"] or date.max, i)):
                take = min(need, lots.rows[i]["quantity"])
                lots.rows[i]["quantity"] -= take
                need -= take
                if need == 0:
                    break
        n += 1
        out[rid] = (True, None, n)
    return out
