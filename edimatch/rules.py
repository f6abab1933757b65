"""Business constants of the reconciliation, kept in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Finding labels, spelled exactly as the report shows them, in rule order.
NOT_FOUND = "NOT FOUND ON ETAIL"
CANCELLED_WITH_INVOICE = "CANCELLED WITH INVOICE"
DUPLICATE_PO = "DUPLICATE PO NUMBER"
SHORTAGE = "PARTIAL FULFILLED - SHORTAGE"
OVERAGE = "PARTIAL FULFILLED - OVERAGE"
PRICE_DIFFERENCE = "PRICE DIFFERENCE"
NEGATIVE_REMAINING = "NEGATIVE REMAINING"
DELETED_SKU = "DELETED SKU ON ETAIL"

LABELS = (
    NOT_FOUND,
    CANCELLED_WITH_INVOICE,
    DUPLICATE_PO,
    SHORTAGE,
    OVERAGE,
    PRICE_DIFFERENCE,
    NEGATIVE_REMAINING,
    DELETED_SKU,
)

DAILY = "daily"
MONTH_END = "month_end"
MODES = (DAILY, MONTH_END)


@dataclass(frozen=True)
class Rules:
    """Parameters of eligibility, periods and discrepancy tests.

    The defaults are the operating values of the invoice desk: only real
    invoices (``DI``) are checked, the holiday PO and freight SKU ``0`` are
    left out, a price may differ by less than 3 percent, the daily run looks
    back five days and a missing PO is reported once the invoice is more than
    one day old.
    """

    invoice_doc_type: str = "DI"
    excluded_po_lower: str = "christmas"
    excluded_sku: str = "0"
    deleted_sku: str = "Deleted"
    cancelled_status: str = "Cancelled"
    # Relative price tolerance as a fraction: numerator / denominator.
    price_tolerance_num: int = 3
    price_tolerance_den: int = 100
    daily_lookback_days: int = 5
    missing_po_grace_days: int = 1
    inbox_glob: str = "810_*.txt"


DEFAULT_RULES = Rules()


def to_date(value: dt.date | str | None) -> dt.date | None:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
