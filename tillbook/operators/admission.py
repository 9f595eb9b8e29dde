"""Order-dependent admission of contended stock, as small per-group pandas steps.

Checkout and write-off requests must behave as if run one at a time: an accepted request
reduces the stock that later requests see. Spark does everything that does not depend on
that order, and decides most requests for *contended* stock keys (whose batch demand could
exceed what they hold) by bounds; only the rest reaches these functions, grouped by the unit that ties them together
(a warehouse, a shop, or a product in a warehouse). Each function walks its group in
request order carrying a few running totals per stock key; the stock snapshot figures
arrive precomputed on every row.

Spark hash-partitions the rows by that unit and sorts each partition in request order;
these functions then stream through the partition's Arrow batches (``mapInPandas``),
so memory holds one batch plus small running totals, never a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd

WAREHOUSE_REPLAY_SCHEMA = ("request_id long, line_no int, kept boolean, accepted boolean, "
                           "reason string")
SHOP_REPLAY_SCHEMA = "request_id long, uncovered_line_no int"
WRITEOFF_REPLAY_SCHEMA = "request_id long, replayed boolean"


def _num(v) -> float | None:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
        return None
    return float(v)


def whole_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Re-chunk sorted Arrow batches so that no request is split across two chunks.

    Rows arrive sorted so that each request's rows are contiguous; the trailing request of
    a batch is held back and prepended to the next one.
    """
    leftover = None
    for pdf in batches:
        if leftover is not None and not leftover.empty:
            pdf = pd.concat([leftover, pdf], ignore_index=True)
        if pdf.empty:
            continue
        ids = pdf["request_id"].to_numpy()
        cut = len(ids)
        while cut > 0 and ids[cut - 1] == ids[-1]:
            cut -= 1
        if cut > 0:
            yield pdf.iloc[:cut]
        leftover = pdf.iloc[cut:]
    if leftover is not None and not leftover.empty:
        yield leftover


def _requests(chunk: pd.DataFrame):
    """(request_id, rows) in the chunk's order."""
    ids = chunk["request_id"].to_numpy()
    start = 0
    for i in range(1, len(ids) + 1):
        if i == len(ids) or ids[i] != ids[start]:
            yield int(ids[start]), chunk.iloc[start:i]
            start = i


def replay_warehouse_checkout(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of contended warehouse orders, sorted by (shop, warehouse, received_at,
    request_id, line_no) within the partition.

    Columns: request_id, shop_id, warehouse_id, line_no, product_id, quantity, n_free
    (other kept lines of the order), pos0 (positive sellable units of the key), neg0
    (negative sellable units). A line is skipped when its quantity exceeds what is
    available now; the order is refused when nothing is left, or when its kept lines of one
    product need more positive stock than remains (FEFO would fall short). State: units
    consumed per (shop, warehouse, product).
    """
    consumed: dict[tuple, float] = {}
    for chunk in whole_requests(batches):
        out = []
        for request_id, lines in _requests(chunk):
            rows = list(lines.itertuples(index=False))
            keys = [(r.shop_id, r.warehouse_id, r.product_id) for r in rows]
            kept = []
            for r, k in zip(rows, keys):
                q = _num(r.quantity)
                avail = float(r.pos0) + float(r.neg0) - consumed.get(k, 0.0)
                kept.append(not (q is not None and q > avail))
            reason = None
            need: dict[tuple, float] = {}
            if int(rows[0].n_free) + sum(kept) == 0:
                reason = "no_valid_items"
            else:
                pos0 = {}
                for r, k, ok in zip(rows, keys, kept):
                    q = _num(r.quantity)
                    pos0[k] = float(r.pos0)
                    if ok and q is not None and q > 0:
                        need[k] = need.get(k, 0.0) + q
                for k, n in need.items():
                    if n > pos0[k] - consumed.get(k, 0.0):
                        reason = "shortfall"
                        break
            accepted = reason is None
            if accepted:
                for k, n in need.items():
                    consumed[k] = consumed.get(k, 0.0) + n
            for r, ok in zip(rows, kept):
                out.append((request_id, int(r.line_no), bool(ok and accepted), accepted, reason))
        yield pd.DataFrame(out, columns=["request_id", "line_no", "kept", "accepted", "reason"])


def replay_shop_checkout(batches: Iterator[pd.DataFrame], policy: str = "each_lot"
                         ) -> Iterator[pd.DataFrame]:
    """Contended lines of shop checkouts, sorted by (shop_id, received_at, request_id, line_no)
    within the partition.

    Columns: request_id, shop_id, line_no, doomed (the order is refused for another reason and
    takes nothing), product_id, expiry_class (the item's expiry when it
    selects lots outside the unexpired set, else NULL), quantity, sum_u/n_u (units and lot
    count of the unexpired lots of the product in the shop), sum_e/n_e (the same for lots
    with the item's expiry), pos_e (positive units of those). 'each_lot': an accepted line
    takes its full quantity from every matching lot, so a later check of the same lots sees
    ``sum - n * taken``. 'fefo': it takes its quantity once, from the dated lots first (up
    to their positive units) and the rest from the unexpired lots. Returns the first line of
    each order that its stock did not cover, NULL if all are covered.
    """
    taken_u: dict[tuple, float] = {}
    taken_e: dict[tuple, float] = {}
    for chunk in whole_requests(batches):
        out = []
        for request_id, lines in _requests(chunk):
            rows = list(lines.itertuples(index=False))
            uncovered = None
            for r in rows:
                ku = (r.shop_id, r.product_id)
                n_u, n_e = (float(r.n_u), float(r.n_e)) if policy == "each_lot" else (1.0, 1.0)
                avail = float(r.sum_u) - n_u * taken_u.get(ku, 0.0)
                if r.expiry_class is not None and not pd.isna(r.expiry_class):
                    avail += float(r.sum_e) - n_e * taken_e.get((*ku, r.expiry_class), 0.0)
                if float(r.quantity) > avail:
                    uncovered = int(r.line_no)
                    break
            if uncovered is None and not rows[0].doomed:
                for r in rows:
                    ku = (r.shop_id, r.product_id)
                    q = float(r.quantity)
                    dated = r.expiry_class is not None and not pd.isna(r.expiry_class)
                    if policy == "each_lot":
                        taken_u[ku] = taken_u.get(ku, 0.0) + q
                        if dated:
                            ke = (*ku, r.expiry_class)
                            taken_e[ke] = taken_e.get(ke, 0.0) + q
                    else:
                        from_e = 0.0
                        if dated:
                            ke = (*ku, r.expiry_class)
                            from_e = min(q, max(float(r.pos_e) - taken_e.get(ke, 0.0), 0.0))
                            taken_e[ke] = taken_e.get(ke, 0.0) + from_e
                        taken_u[ku] = taken_u.get(ku, 0.0) + q - from_e
            out.append((request_id, uncovered))
        yield pd.DataFrame(out, columns=["request_id", "uncovered_line_no"]).astype({"uncovered_line_no": "Int32"})


def replay_writeoffs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Open write-offs, sorted per (product, warehouse) in request order: each is accepted if
    those accepted before it took no more than its ``room``. One total is held at a time.
    """
    key, taken = None, 0
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if (r.product_id, r.warehouse_id) != key:
                key, taken = (r.product_id, r.warehouse_id), 0
            fits = taken <= r.room
            taken += r.quantity if fits else 0
            out.append((r.request_id, fits))
        yield pd.DataFrame(out, columns=["request_id", "replayed"])
