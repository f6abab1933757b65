"""Small tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from edimatch import schemas


def invoice_rows(spark, rows):
    """``rows``: dicts with any invoice_lines fields; the rest get defaults."""
    defaults = dict(
        filename="810_T_1.txt",
        po_number="PO1",
        invoice_number="INV1",
        date=dt.date(2020, 1, 31),
        doc_type="DI",
        quantity=1,
        unit_price=Decimal("1.0000"),
        total=None,
        description="Item",
        sku="A",
        measure_unit="EA",
    )
    data = []
    for r in rows:
        d = {**defaults, **r}
        d["unit_price"] = Decimal(str(d["unit_price"])).quantize(Decimal("0.0001"))
        if d["total"] is None:
            d["total"] = (d["quantity"] * d["unit_price"]).quantize(Decimal("0.01"))
        data.append(tuple(d[c] for c in schemas.INVOICE_LINE_COLUMNS))
    return spark.createDataFrame(data, schemas.INVOICE_LINES)


def receipt_rows(spark, rows):
    """``rows``: dicts with any receipts fields; the rest get defaults."""
    defaults = dict(
        po_number="PO1",
        status="Open",
        sku="A",
        date=dt.date(2020, 1, 31),
        measure_unit="EA",
        uom_quantity=1,
        received=1,
        remaining=0,
        quantity=1,
        unit_price=Decimal("1.0000"),
    )
    data = []
    for r in rows:
        d = {**defaults, **r}
        if d["unit_price"] is not None:
            d["unit_price"] = Decimal(str(d["unit_price"])).quantize(Decimal("0.0001"))
        data.append(tuple(d[c] for c in schemas.RECEIPT_COLUMNS))
    return spark.createDataFrame(data, schemas.RECEIPTS)
