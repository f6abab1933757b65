"""Files that differ from the usual: line breaks, odd names, amounts too large, re-sent copies."""

from __future__ import annotations

import os

import pytest
from edimatch.operators import extract, totals
from edimatch.operators.components import connected_components

# Made-up documents for these tests.
DOCUMENT = "BIG*20261201*INV{n}**5500000009***DI~{eol}IT1*1*{quantity}*EA*{price}**VP*SKU1~{eol}PID*F****Lamp~{eol}"


def _document(n: int, eol: str = "", quantity: int = 2, price: str = "1.50") -> str:
    return DOCUMENT.format(n=n, eol=eol, quantity=quantity, price=price)


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_amount_too_large_rejects_its_file_only(spark):
    docs = spark.createDataFrame(
        [("810_a_1.txt", _document(1)), ("810_a_2.txt", _document(2, quantity=2_000_000_000, price="99999999"))], "filename string, text string"
    )
    assert [r.filename for r in extract.invoice_lines(docs).collect()] == ["810_a_1.txt"]
    assert [(r.filename, r.reason) for r in extract.rejects(docs).collect()] == [("810_a_2.txt", "BAD_ITEM")]


def test_mean_price_keeps_all_digits(spark):
    rows = [("P", "S", "Open", p) for p in ("0.0001", "0", "0")]
    receipts = spark.createDataFrame(rows, "po_number string, sku string, status string, price string").selectExpr(
        "po_number", "status", "sku", "DATE '2026-12-01' AS date", "'EA' AS measure_unit", "1 AS uom_quantity",
        "2000000000 AS received", "2000000000 AS remaining", "1 AS quantity", "CAST(price AS DECIMAL(18,4)) AS unit_price",
    )
    row = totals.receipt_totals(receipts).first()
    assert row.unit_price == pytest.approx(0.0001 / 3, rel=1e-12)
    assert row.rev_quantity == 12_000_000_000


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}
