"""Jobs around the invoice and receipts tables, on made-up documents."""

from __future__ import annotations

import datetime as dt
import glob

from builders import invoice_rows, receipt_rows
from edimatch.operators import control_totals, extract, findings, order_lines
from edimatch.plans import runs


def _document(n: int, quantities: list[int], tail: str = "") -> str:
    items = "".join(f"IT1*{i}*{q}*EA*1.005**VP*SKU{i}~PID*F****Lamp~" for i, q in enumerate(quantities))
    return f"TDS*1~BIG*20261201*INV{n}**5500000009***DI~{items}{tail}"


def _docs(spark, texts: dict[str, str]):
    return spark.createDataFrame(list(texts.items()), "filename string, text string")


def test_control_totals(spark):
    docs = _docs(spark, {
        "good": _document(1, [1, 2], "TDS*302~CTT*2~TDS*9~"),
        "wrong": _document(2, [1], "TDS*-5~CTT*1~"),
        "unreadable": _document(3, [], "TDS*1.00~CTT~CTT*0~"),
        "rejected": "TDS*1~",
    })
    found = {r[0]: tuple(None if x is None else float(x) for x in r[1:]) for r in control_totals.control_totals_check(docs).collect()}
    assert found == {"good": (3.02, 3.02, 2, 2, 1), "wrong": (-0.05, 1.01, 1, 1, 0), "unreadable": (None, 0, None, 0, 0)}


def test_overbilling_starts_on_the_day_the_order_is_exceeded(spark):
    day = [dt.date(2026, 12, d) for d in (1, 2, 3)]
    lines = invoice_rows(spark, [dict(date=day[0], quantity=6), dict(date=day[1], quantity=3), dict(date=day[1], quantity=4), dict(date=day[2], quantity=1)])
    receipts = receipt_rows(spark, [dict(quantity=2, uom_quantity=6), dict(quantity=5, uom_quantity=None)])
    assert [tuple(r) for r in order_lines.overbilled_order_lines(lines, receipts).collect()] == [("PO1", "A", 12, 14, day[1])]


def test_inbox_profiles(spark):
    docs = _docs(spark, {"b": _document(2, [1, 2]), "a": _document(1, [1]), "empty": ""})
    by_po = extract.invoices_by_po(docs).collect()
    assert [(r.po_number, [(i.filename, i.invoice_number, i.item_count) for i in r.invoices]) for r in by_po] == [
        ("5500000009", [("a", "INV1", 1), ("b", "INV2", 2)])
    ]
    assert {tuple(r) for r in extract.segment_tag_counts(docs).collect()} == {
        ("TDS", 2, 2), ("BIG", 2, 2), ("IT1", 3, 2), ("PID", 3, 2), ("", 3, 3)
    }
