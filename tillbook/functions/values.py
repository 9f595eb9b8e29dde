"""Enumerations and money rules shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MONEY_SUM

# Order statuses, as stored (NFC).
PROCESSING = "đang xử lý"
AWAITING_PICKUP = "chờ lấy hàng"
COMPLETED = "thành công"
ORDER_STATUSES = (PROCESSING, AWAITING_PICKUP, COMPLETED)

# Payment methods: cash and bank transfer.
PAYMENT_METHODS = ("tiền mặt", "chuyển khoản")

# Tax rate on the order subtotal.
TAX_RATE = "0.08"

STAFF_ROLE = "staff"


def completed(status: Column | str = "status") -> Column:
    """status = completed. A plain equality (NULL counts as not completed in filters and
    ``when``), so it is pushed down to the Parquet scan."""
    c = F.col(status) if isinstance(status, str) else status
    return c == F.lit(COMPLETED)


def revenue_amount(basis: str = "reported") -> Column:
    """Per-order revenue.

    'reported' adds the stored tax to the tax-inclusive total, as the sales dashboards do;
    'gross' is the stored total; 'net' removes the tax once.
    """
    if basis == "reported":
        return F.col("total_price") + F.col("tax")
    if basis == "gross":
        return F.col("total_price")
    if basis == "net":
        return F.col("total_price") - F.col("tax")
    raise ValueError(f"unknown revenue basis {basis!r}")


def money_sum(col: Column) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def money_sum0(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)
