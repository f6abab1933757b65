"""Extraction of invoices from X12 810 documents."""

from __future__ import annotations

import pytest
from compare import spark_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edimatch.operators import extract as X
from edimatch.sources import inbox
from edimatch.sources.tables import Tables

H = "BIG*20200131*INV1**PO1***DI~"

# Documents made up for the tests: each one exercises one extraction rule.
DOCUMENTS = {
    "apostrophe": f"ST*810*1~{H}IT1*1*10*EA*5.25**VP*A~PID*F****Men's glove~SE*5*1~",
    "empty_price": f"{H}IT1*1*3*CA***VP*B~PID*F****Tape~",
    "line_breaks": f"{H}\r\nIT1*1*1*EA*0.125**VP*A~\nPID*F****Pin~",
    "next_not_pid": f"{H}IT1*1*1*EA*2**VP*A~IT1*2*1*EA*3*PE*VP*B~PID*F****Cap~",
    "items_before_header": f"IT1*1*1*EA*2**VP*A~PID*F****Pin~{H}",
    "two_headers": f"{H}IT1*1*1*EA*2**VP*A~PID*F****Pin~BIG*20200131*INV2**PO2***DI~IT1*1*2*EA*3**VP*B~PID*F****Cap~",
    "no_header": "ST*810*1~SE*2*1~",
    "bad_date": "BIG*20200230*INV1**PO1***DI~IT1*1*1*EA*2**VP*A~PID*F****Pin~",
    "short_header": "BIG*20200131*INV1**PO1~IT1*1*1*EA*2**VP*A~PID*F****Pin~",
    "decimal_quantity": f"{H}IT1*1*1*EA*2**VP*A~PID*F****Pin~IT1*2*1.5*EA*2**VP*B~PID*F****Cap~",
    "next_too_short": f"{H}IT1*1*1*EA*2**VP*A~CTT*1~",
    "cut_after_item": f"{H}IT1*1*1*EA*2**VP*A",
    "empty_file": "",
    "lower_case_tag": "big*20200131*INV1**PO1***DI~IT1*1*1*EA*2**VP*A~PID*F****Pin~",
    "thousands_quantity": f"{H}IT1*1*1,020*EA*2**VP*A~PID*F****Pin~",
    "thousands_price": f"{H}IT1*1*1*EA*1,000.50**VP*A~PID*F****Pin~",
    "signs_and_spaces": f"{H}IT1*1*-2*EA*+1.5**VP*A ~PID*F****Señal tarp~",
    "open_decimals": f"{H}IT1*1*2*EA*.5**VP*A~PID*F****Pin~IT1*2*2*EA*5.**VP*B~PID*F****Cap~IT1*3*2*EA*-.5**VP*C~PID*F****Nut~",
    "lone_point": f"{H}IT1*1*1*EA*.**VP*A~PID*F****Pin~",
    "iso_date": "BIG*2026-12-01*INV1**PO1***DI~IT1*1*1*EA*2**VP*A~PID*F****Pin~",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sorted(DOCUMENTS.items()), "filename string, text string")


def test_lines(docs):
    got = X.invoice_lines(docs).select("filename", "po_number", "sku", "quantity", "total", "description").collect()
    rows = sorted((r.filename, r.po_number, r.sku, r.quantity, str(r.total), r.description) for r in got)
    assert rows == sorted([
        ("apostrophe", "PO1", "A", 10, "52.50", "Mens glove"),
        ("empty_price", "PO1", "B", 3, "0.00", "Tape"),
        ("line_breaks", "PO1", "A", 1, "0.12", "Pin"),
        ("next_not_pid", "PO1", "A", 1, "2.00", "PE"),
        ("next_not_pid", "PO1", "B", 1, "3.00", "Cap"),
        ("two_headers", "PO2", "B", 2, "6.00", "Cap"),
        ("signs_and_spaces", "PO1", "A ", -2, "-3.00", "Señal tarp"),
        ("open_decimals", "PO1", "A", 2, "1.00", "Pin"),
        ("open_decimals", "PO1", "B", 2, "10.00", "Cap"),
        ("open_decimals", "PO1", "C", 2, "-1.00", "Nut"),
    ])


def test_rejects(docs):
    got = X.rejects(docs).collect()
    assert sorted((r.filename, r.pos, r.reason) for r in got) == sorted(
        [
            ("two_headers", 0, "SUPERSEDED_HEADER"),
            ("no_header", None, "NO_HEADER"),
            ("bad_date", 0, "BAD_HEADER"),
            ("short_header", 0, "BAD_HEADER"),
            ("decimal_quantity", 3, "BAD_ITEM"),
            ("next_too_short", 1, "BAD_ITEM"),
            ("cut_after_item", 1, "BAD_ITEM"),
            ("empty_file", None, "NO_HEADER"),
            ("lower_case_tag", None, "NO_HEADER"),
            ("thousands_quantity", 1, "BAD_ITEM"),
            ("thousands_price", 1, "BAD_ITEM"),
            ("lone_point", 1, "BAD_ITEM"),
            ("iso_date", 0, "BAD_HEADER"),
        ],
        key=str,
    )
    seg = [r.segment for r in got if r.filename == "decimal_quantity"][0]
    assert seg == "IT1*2*1.5*EA*2**VP*B"


def test_headers_and_items(docs):
    hdr = {r.filename: r for r in X.headers(docs).collect()}
    assert set(hdr) == {"apostrophe", "empty_price", "line_breaks", "next_not_pid", "items_before_header", "two_headers", "signs_and_spaces", "open_decimals"}
    assert hdr["items_before_header"].item_count == 0 and hdr["two_headers"].pos == 3 and hdr["apostrophe"].pos == 1
    items = [r for r in X.items(docs).collect() if r.filename == "apostrophe"]
    assert items[0].description == "Men's glove" and str(items[0].unit_price) == "5.2500"
    assert items[0].line_number == "1" and items[0].pos == 2


def test_segments_law(docs):
    segs = X.segments(docs).collect()
    by_file = {}
    for r in segs:
        by_file.setdefault(r.filename, []).append(r)
    for name, text in DOCUMENTS.items():
        pieces = sorted(by_file[name], key=lambda r: r.pos)
        assert [r.pos for r in pieces] == list(range(len(pieces)))
        assert "~".join(r.segment for r in pieces) == text.replace("\r", "").replace("\n", "")
    empty = by_file["empty_file"]
    assert len(empty) == 1 and empty[0].segment == "" and list(empty[0].elements) == [""] and empty[0].tag == ""


def _render(lines):
    """810 documents from invoice rows, one per file, items in row order."""
    docs = {}
    for r in lines:
        price = "" if r["unit_price"] == 0 else str(r["unit_price"])
        head = f"ST*810*0001~BIG*{r['date']:%Y%m%d}*{r['invoice_number']}**{r['po_number']}***{r['doc_type']}~"
        item = f"IT1*1*{r['quantity']}*{r['measure_unit']}*{price}**VP*{r['sku']}~PID*F****{r['description']}~"
        docs.setdefault(r["filename"], head)
        docs[r["filename"]] += item
    return {k: v + "SE*1*0001~" for k, v in docs.items()}


text_atom = st.text(alphabet=st.characters(blacklist_characters="*~\r\n'", min_codepoint=32, max_codepoint=0x24F), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "filename": st.sampled_from(["810_a.txt", "810_b.txt", "810_c.txt"]),
                "po_number": st.sampled_from(["4500000001", "Christmas ", "5500000001"]),
                "invoice_number": st.sampled_from(["INV1", "CM2"]),
                "doc_type": st.sampled_from(["DI", "CR"]),
                "quantity": st.integers(-5, 100000),
                "unit_price": st.decimals(min_value=0, max_value=9999, places=4, allow_nan=False),
                "sku": text_atom.filter(lambda s: s != ""),
                "measure_unit": st.sampled_from(["EA", "CA", "PC"]),
                "description": text_atom,
            }
        ),
        min_size=1,
        max_size=8,
    )
)
def test_render_then_extract_is_identity(spark, lines):
    import datetime as dt

    by_file = {}
    for r in lines:
        r["date"] = dt.date(2026, 12, 1)
        first = by_file.setdefault(r["filename"], r)
        for k in ("po_number", "invoice_number", "doc_type", "date"):
            r[k] = first[k]
    docs = spark.createDataFrame(sorted(_render(lines).items()), "filename string, text string")
    got = spark_rows(X.invoice_lines(docs), ["filename", "po_number", "quantity", "unit_price", "sku", "description"])
    want = spark_rows(
        spark.createDataFrame(
            [(r["filename"], r["po_number"], r["quantity"], r["unit_price"], r["sku"], r["description"]) for r in lines],
            "filename string, po_number string, quantity int, unit_price decimal(18,4), sku string, description string",
        )
    )
    assert got == want


def test_stored_lines_round_trip(spark, sf001):
    """Stored lines rendered as documents extract back to the same rows."""
    from pyspark.sql import functions as F

    lines = Tables(spark, sf001).invoice_lines()
    price = F.when(F.col("unit_price") == 0, F.lit("")).otherwise(F.col("unit_price").cast("string"))
    item = F.concat(
        F.lit("IT1*1*"), F.col("quantity").cast("string"), F.lit("*"), F.col("measure_unit"), F.lit("*"), price,
        F.lit("**VP*"), F.col("sku"), F.lit("~PID*F****"), F.col("description"), F.lit("~"),
    )
    head = F.concat(
        F.lit("BIG*"), F.date_format("date", "yyyyMMdd"), F.lit("*"), F.col("invoice_number"), F.lit("**"),
        F.col("po_number"), F.lit("***"), F.col("doc_type"), F.lit("~"),
    )
    docs = lines.groupBy("filename").agg(
        F.concat(F.first(head), F.array_join(F.collect_list(item), "")).alias("text")
    )
    cols = ["filename", "po_number", "invoice_number", "date", "doc_type", "quantity", "unit_price", "description", "sku", "measure_unit"]
    assert spark_rows(X.invoice_lines(docs), cols) == spark_rows(lines, cols)


def test_inbox_latest_arrival_and_glob(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 12, 1, 8), dt.datetime(2026, 12, 2, 8)
    rows = [
        ("810_a.txt", "\ufeffold", t1),
        ("810_a.txt", "new", t2),
        ("810_b.txt", "b", t1),
        ("810_b.txt", "c", t1),
        ("997_x.txt", "x", t1),
        ("810_x.TXT", "x", t1),
        ("810_x.txt.part", "x", t1),
        ("810_z.txt", "", t1),
        ("810_%_.txt", "\ufeff\ufeffq", t1),
    ]
    df = spark.createDataFrame(rows, "filename string, text string, arrived_at timestamp")
    got = {r.filename: r.text for r in inbox.documents(df).collect()}
    assert got == {"810_a.txt": "new", "810_b.txt": "c", "810_z.txt": "", "810_%_.txt": "\ufeffq"}
    assert inbox.file_count(inbox.documents(df)).first().files == 4


def test_nested_invoices(docs):
    got = {r.filename: r for r in X.invoices(docs).collect()}
    assert set(got) == {"apostrophe", "empty_price", "line_breaks", "next_not_pid", "items_before_header", "two_headers", "signs_and_spaces", "open_decimals"}
    two = got["next_not_pid"]
    assert two.po_number == "PO1" and [i.sku for i in two.items] == ["A", "B"]
    assert got["items_before_header"].items == []
