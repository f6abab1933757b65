"""Every version of the receipt lines, so that a past reconciliation can be repeated.

An export of a warehouse holds its whole snapshot of a day and replaces the one
before. A line that several exports in a row hold equally often is one row of the
history, valid from the first of them until the next export without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edimatch.functions.edi import strip_bom
from edimatch.schemas import RECEIPT_COLUMNS, RECEIPTS

FILE_NAME = r"^received_po_wh([0-9]{2})_([0-9]{8})_[0-9]+\.csv\z"
BAD_NAME, NO_HEADER, NO_LINES, BAD_LINE = "BAD_NAME", "NO_HEADER", "NO_LINES", "BAD_LINE"

SNAPSHOT = ["warehouse", "snapshot_day"]
_FORMS = {"int": r"^-?[0-9]+\z", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "decimal(18,4)": r"^-?[0-9]+([.][0-9]{1,4})?\z"}
_FILLED = ["po_number", "sku", "date"]
_MALFORMED = "_malformed"


def _typed_line(line: Column) -> Column:
    """The typed fields of a line, and whether it is a good one (``ok``)."""
    fields = ", ".join(f"{c} string" for c in [*RECEIPT_COLUMNS, _MALFORMED])
    raw = F.from_csv(line, fields, {"escape": '"', "columnNameOfCorruptRecord": _MALFORMED})

    def typed(c: Column) -> Column:
        texts = {f.name: F.when(c[f.name] != "", c[f.name]) for f in RECEIPTS.fields}
        ok, values = c[_MALFORMED].isNull(), []
        for f in RECEIPTS.fields:
            kind, text = f.dataType.simpleString(), texts[f.name]
            value = text if kind == "string" else F.when(text.rlike(_FORMS[kind]), text.try_cast(kind))
            values.append(value.alias(f.name))
            ok = ok & (value.isNotNull() if f.name in _FILLED else (value.isNotNull() | text.isNull()))
        return F.struct(*values, F.coalesce(ok, F.lit(False)).alias("ok"))

    return F.get(F.transform(F.array(raw), typed), 0)


def export_lines(files: DataFrame) -> DataFrame:
    """Parsed exports, one row each: ``file_id, filename, received_at, warehouse, snapshot_day, lines, reason``.

    ``reason`` is null for a good file: its name is that of an export, it has the
    header and further lines, and every one of these can be read. ``lines``
    holds the distinct lines of a good file, each with its ``copies``.
    """
    rows = F.filter(F.split(strip_bom(F.coalesce("text", F.lit(""))), "\r?\n", -1), lambda x: x != "")
    parsed = files.select(
        "file_id",
        "filename",
        "received_at",
        F.regexp_extract("filename", FILE_NAME, 1).alias("warehouse"),
        F.try_to_date(F.regexp_extract("filename", FILE_NAME, 2), "yyyyMMdd").alias("snapshot_day"),
        rows.alias("rows"),
    ).withColumn("typed", F.transform(F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0))), _typed_line))
    reason = (
        F.when(~F.col("filename").rlike(FILE_NAME) | F.col("snapshot_day").isNull(), BAD_NAME)
        .when(~F.coalesce(F.get("rows", F.lit(0)) == ",".join(RECEIPT_COLUMNS), F.lit(False)), NO_HEADER)
        .when(F.size("rows") < 2, NO_LINES)
        .when(F.exists("typed", lambda x: ~x["ok"]), BAD_LINE)
    )
    return parsed.withColumn("reason", reason).select("file_id", "filename", "received_at", *SNAPSHOT, "typed", "reason")


def good_lines(exports: DataFrame) -> DataFrame:
    """The distinct lines of the good exports and how often each stands there (``copies``)."""
    keys = ["file_id", "received_at", *SNAPSHOT]
    lines = exports.where("reason IS NULL").select(*keys, F.explode("typed").alias("line"))
    return lines.select(*keys, *[F.col(f"line.{c}").alias(c) for c in RECEIPT_COLUMNS]).groupBy(*keys, *RECEIPT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )


def line_history(lines: DataFrame) -> DataFrame:
    """When each line was valid, from the :func:`good_lines` of all exports of its snapshot.

    Of exports received at the same time only the one with the greatest id counts.
    """
    order = Window.partitionBy(*SNAPSHOT).orderBy("received_at")
    versions = (
        lines.groupBy(*SNAPSHOT, "received_at").agg(F.max("file_id").alias("file_id"))
        .select("file_id", F.row_number().over(order).alias("version"), F.lead("received_at").over(order).alias("replaced_at"))
    )
    same = Window.partitionBy(*SNAPSHOT, *RECEIPT_COLUMNS).orderBy("version")
    goes_on = (F.lag("version").over(same) == F.col("version") - 1) & (F.lag("copies").over(same) == F.col("copies"))
    stretch = F.sum(F.when(goes_on, 0).otherwise(1)).over(same)
    return (
        lines.join(versions, "file_id")
        .withColumn("stretch", stretch)
        .groupBy(*SNAPSHOT, *RECEIPT_COLUMNS, "copies", "stretch")
        .agg(F.min("received_at").alias("valid_from"), F.max(F.struct("version", "replaced_at")).alias("_last"))
        .select(*SNAPSHOT, *RECEIPT_COLUMNS, "copies", "valid_from", F.col("_last.replaced_at").alias("valid_to"))
    )
