"""Extraction of invoices from a table of documents ``(filename, text)``.

Each document is parsed within its own row by array expressions: the text
is split into segments and elements, the positions of headers and items are
found, and every check and field is a column expression. Documents never
leave their partition, so extraction adds no shuffle and scales with the
number of files; a document is bounded by the size of one file.

Rules of extraction:

* The header is the last ``BIG`` segment (tags are case-sensitive); earlier
  ones are superseded. No header means no invoice.
* Items are the ``IT1`` segments after the header. An item's description is
  element 5 of the next segment, whatever its tag.
* A bad header or any bad item rejects the whole file, so a file is loaded
  whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.functions import edi
from edimatch.functions.money import line_total, line_total_fits

NO_HEADER = "NO_HEADER"
BAD_HEADER = "BAD_HEADER"
BAD_ITEM = "BAD_ITEM"
SUPERSEDED_HEADER = "SUPERSEDED_HEADER"
FATAL_REASONS = (NO_HEADER, BAD_HEADER, BAD_ITEM)

_REJECT_TYPE = "struct<pos:int,reason:string,segment:string>"
_ITEM_TYPE = "array<struct<pos:int,seg:string,el:array<string>,next_el:array<string>,ok:boolean>>"


def segments(docs: DataFrame) -> DataFrame:
    """One row per segment: ``filename, pos, segment, tag, elements``.

    CR and LF are removed, the text is split on ``~`` keeping empty pieces
    (the piece after the last ``~`` included) and each piece on ``*``.
    """
    exploded = docs.select("filename", F.posexplode(edi.segments_of(F.col("text"))).alias("pos", "segment"))
    return exploded.select(
        "filename",
        F.col("pos").cast("int").alias("pos"),
        "segment",
        edi.element(edi.elements_of(F.col("segment")), 0).alias("tag"),
        edi.elements_of(F.col("segment")).alias("elements"),
    )


def _keys(docs: DataFrame) -> list[str]:
    """Columns that identify a document: ``filename`` and any extra ones.

    Extra columns (such as an arrival time) travel through every output,
    after the output's own columns.
    """
    return ["filename"] + [c for c in docs.columns if c not in ("filename", "text")]


def _extra(docs: DataFrame) -> list[str]:
    return _keys(docs)[1:]


PARSED_COLUMNS = ("filename", "header", "superseded", "items", "header_ok")


def _parsed_extra(parsed: DataFrame) -> list[str]:
    return [c for c in parsed.columns if c not in PARSED_COLUMNS]


def parse(docs: DataFrame) -> DataFrame:
    """Per document: its segments with their checks, header and items.

    Columns: ``filename, header, superseded, items, header_ok`` where every
    segment is a struct ``(pos, seg, el, next_el)`` and each item also has
    ``ok``. No lambda refers to a column computed outside it, so the
    optimizer cannot inline a whole document into a per-item expression:
    the work stays linear in the size of the document.
    """
    indexed = F.transform(
        edi.segments_of(F.col("text")),
        lambda s, i: F.struct(i.alias("pos"), s.alias("seg"), edi.elements_of(s).alias("el")),
    )
    keys = _keys(docs)
    staged = docs.select(*keys, indexed.alias("_idx"))
    with_next = F.zip_with(
        "_idx",
        F.slice("_idx", 2, F.greatest(F.size("_idx") - 1, F.lit(1))),
        lambda a, b: F.struct(
            a["pos"].alias("pos"), a["seg"].alias("seg"), a["el"].alias("el"), b["el"].alias("next_el")
        ),
    )
    staged = staged.select(*keys, with_next.alias("_segs"))
    staged = staged.select(
        *keys,
        "_segs",
        F.filter("_segs", lambda x: edi.element(x["el"], 0) == edi.HEADER_TAG).alias("_bigs"),
    )
    header = F.try_element_at(F.col("_bigs"), F.lit(-1))
    staged = staged.select(
        *keys,
        "_segs",
        header.alias("header"),
        F.slice("_bigs", 1, F.greatest(F.size("_bigs") - 1, F.lit(0))).alias("superseded"),
    )
    after_header = F.slice("_segs", F.col("header.pos") + 2, F.size("_segs"))
    items = F.filter(after_header, lambda x: edi.element(x["el"], 0) == edi.ITEM_TAG)

    def item_check(x: Column) -> Column:
        el, nxt = x["el"], x["next_el"]
        ok = (
            (F.size(el) >= 8)
            & edi.parse_int(edi.element(el, 2)).isNotNull()
            & edi.parse_price(edi.element(el, 4)).isNotNull()
            & line_total_fits(edi.parse_int(edi.element(el, 2)), edi.parse_price(edi.element(el, 4)))
            & nxt.isNotNull()
            & (F.size(nxt) >= 6)
        )
        return F.struct(
            x["pos"].alias("pos"),
            x["seg"].alias("seg"),
            x["el"].alias("el"),
            x["next_el"].alias("next_el"),
            F.coalesce(ok, F.lit(False)).alias("ok"),
        )

    hdr_el = F.col("header.el")
    header_ok = (F.size(hdr_el) >= 8) & edi.parse_date(edi.element(hdr_el, 1)).isNotNull()
    return staged.select(
        *keys,
        "header",
        "superseded",
        F.coalesce(F.transform(items, item_check), F.array().cast(_ITEM_TYPE)).alias("items"),
        F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
    )


def fatal() -> Column:
    """Over a parsed document: true when it cannot give an invoice."""
    bad_item = F.exists("items", lambda c: ~c["ok"])
    return F.col("header").isNull() | ~F.col("header_ok") | bad_item


def rejects(docs: DataFrame) -> DataFrame:
    """Every problem that stops or alters extraction: ``filename, pos, reason, segment``.

    NO_HEADER (pos and segment NULL), BAD_HEADER, one BAD_ITEM per bad item
    of a good header, and one non-fatal SUPERSEDED_HEADER per earlier header.
    """
    return rejects_of(parse(docs))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """:func:`rejects` over the output of :func:`parse`."""
    reject_array = f"array<{_REJECT_TYPE}>"

    def reject(pos: Column, reason: str, segment: Column) -> Column:
        return F.struct(pos.alias("pos"), F.lit(reason).alias("reason"), segment.alias("segment"))

    no_header = F.when(
        F.col("header").isNull(),
        F.array(reject(F.lit(None).cast("int"), NO_HEADER, F.lit(None).cast("string"))),
    )
    bad_header = F.when(
        F.col("header").isNotNull() & ~F.col("header_ok"),
        F.array(reject(F.col("header.pos"), BAD_HEADER, F.col("header.seg"))),
    )
    bad_items = F.when(
        F.col("header").isNotNull() & F.col("header_ok"),
        F.transform(
            F.filter("items", lambda c: ~c["ok"]),
            lambda c: reject(c["pos"], BAD_ITEM, c["seg"]),
        ),
    )
    superseded = F.transform("superseded", lambda b: reject(b["pos"], SUPERSEDED_HEADER, b["seg"]))
    empty = F.array().cast(reject_array)
    all_rejects = F.concat(
        F.coalesce(no_header.cast(reject_array), empty),
        F.coalesce(bad_header.cast(reject_array), empty),
        F.coalesce(bad_items.cast(reject_array), empty),
        F.coalesce(superseded.cast(reject_array), empty),
    )
    return parsed.select("filename", F.inline(all_rejects), *_parsed_extra(parsed))


def _when_good(rows: Column) -> Column:
    """``rows`` for a document that gives an invoice, else NULL (no rows).

    Used inside ``inline`` instead of a filter: a filter would be pushed
    below the parse and evaluate the whole parse a second time.
    """
    return F.when(~fatal(), rows)


def headers(docs: DataFrame) -> DataFrame:
    """The invoice header of each document that gives an invoice.

    ``filename, pos, invoice_number, date, po_number, doc_type, item_count``;
    texts are taken exactly, empty elements give ''.
    """
    hdr = F.col("header.el")
    row = F.struct(
        F.col("header.pos").cast("int").alias("pos"),
        edi.element(hdr, 2).alias("invoice_number"),
        edi.parse_date(edi.element(hdr, 1)).alias("date"),
        edi.element(hdr, 4).alias("po_number"),
        edi.element(hdr, 7).alias("doc_type"),
        F.size("items").cast("int").alias("item_count"),
    )
    return parse(docs).select("filename", F.inline(_when_good(F.array(row))), *_extra(docs))


def _item_struct(c: Column) -> Column:
    el, nxt = c["el"], c["next_el"]
    return F.struct(
        c["pos"].cast("int").alias("pos"),
        edi.element(el, 1).alias("line_number"),
        edi.parse_int(edi.element(el, 2)).alias("quantity"),
        edi.element(el, 3).alias("measure_unit"),
        edi.parse_price(edi.element(el, 4)).alias("unit_price"),
        edi.element(el, 7).alias("sku"),
        edi.element(nxt, 5).alias("description"),
    )


def items(docs: DataFrame) -> DataFrame:
    """Typed invoice items of each document that gives an invoice.

    ``filename, pos, line_number, quantity, measure_unit, unit_price, sku,
    description``; the description keeps its apostrophes.
    """
    typed = _when_good(F.transform("items", _item_struct))
    return parse(docs).select("filename", F.inline(typed), *_extra(docs))


def invoice_lines(docs: DataFrame) -> DataFrame:
    """Rows of the invoice table, one per item, header fields repeated.

    ``total`` is quantity times price rounded half to even to cents and the
    description loses every apostrophe. A header without items gives no row.
    """
    return invoice_lines_of(parse(docs))


def invoice_lines_of(parsed: DataFrame) -> DataFrame:
    """:func:`invoice_lines` over the output of :func:`parse`."""
    extra = _parsed_extra(parsed)
    typed = _when_good(F.transform("items", _item_struct))
    flat = parsed.select("filename", F.col("header.el").alias("_hdr"), F.inline(typed), *extra)
    hdr = F.col("_hdr")
    return flat.select(
        "filename",
        edi.element(hdr, 4).alias("po_number"),
        edi.element(hdr, 2).alias("invoice_number"),
        edi.parse_date(edi.element(hdr, 1)).alias("date"),
        edi.element(hdr, 7).alias("doc_type"),
        "quantity",
        "unit_price",
        line_total(F.col("quantity"), F.col("unit_price")).alias("total"),
        F.translate(F.col("description"), "'", "").alias("description"),
        "sku",
        "measure_unit",
        *extra,
    )


def invoices(docs: DataFrame) -> DataFrame:
    """Nested invoices: the header columns plus ``items`` as an array of structs."""
    hdr = F.col("header.el")
    row = F.struct(
        edi.element(hdr, 2).alias("invoice_number"),
        edi.parse_date(edi.element(hdr, 1)).alias("date"),
        edi.element(hdr, 4).alias("po_number"),
        edi.element(hdr, 7).alias("doc_type"),
        F.transform("items", _item_struct).alias("items"),
    )
    return parse(docs).select("filename", F.inline(_when_good(F.array(row))))


def invoices_by_po(docs: DataFrame) -> DataFrame:
    """Extracted invoices grouped by PO, one struct per file sorted by filename."""
    hdrs = headers(docs)
    entry = F.struct("filename", "invoice_number", "date", "doc_type", "item_count")
    return hdrs.groupBy("po_number").agg(F.array_sort(F.collect_list(entry)).alias("invoices"))


def segment_tag_counts(docs: DataFrame) -> DataFrame:
    """Segments and distinct files per exact tag."""
    per_file = segments(docs).groupBy("tag", "filename").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("tag").agg(
        F.sum("n").cast("long").alias("segments"), F.count(F.lit(1)).alias("files")
    )


def document_outcomes(docs: DataFrame) -> DataFrame:
    """Per document: whether it is fatal, superseded, and its item count."""
    return document_outcomes_of(parse(docs))


def document_outcomes_of(parsed: DataFrame) -> DataFrame:
    """:func:`document_outcomes` over the output of :func:`parse`."""
    return parsed.select(
        "filename",
        fatal().alias("fatal"),
        (F.size("superseded") > 0).alias("superseded"),
        F.size("items").cast("long").alias("item_count"),
        *_parsed_extra(parsed),
    )
