"""Receipt files of the warehouses turned into rows of the receipts table.

A file ``received_po_<warehouse>_<yyyyMMdd>_<id>.csv`` holds the receipt lines
of one export. When a warehouse exports a day again, the latest export stands
for that day; an export without any readable line replaces nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edimatch.functions.edi import strip_bom
from edimatch.schemas import RECEIPT_COLUMNS, RECEIPTS

FILE_NAME = r"^received_po_([^_]+)_([0-9]{8})_[0-9]+\.csv\z"
CUT_OFF = "CUT_OFF"
BAD_VALUE = "BAD_VALUE"
NO_PO_NUMBER = "NO_PO_NUMBER"

_FORMS = {"int": r"^-?[0-9]+\z", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "decimal(18,4)": r"^-?[0-9]+([.][0-9]+)?\z"}


def _typed(name: str, type_name: str) -> Column:
    text = F.col(f"fields.{name}")
    if type_name == "string":
        return text
    return F.when(text.rlike(_FORMS[type_name]), text.try_cast(type_name))


def receipt_lines(files: DataFrame) -> DataFrame:
    """Every line of the receipt files with its typed columns and, if it cannot be used, a ``reason``.

    ``files`` has ``file_id, filename, text, received_at``. Other names, such
    as files still being written, are skipped. A last line without a line end
    was cut off. Empty fields are null.
    """
    named = files.where(F.col("filename").rlike(FILE_NAME)).select(
        "file_id",
        "filename",
        "received_at",
        F.regexp_extract("filename", FILE_NAME, 1).alias("warehouse"),
        F.regexp_extract("filename", FILE_NAME, 2).alias("day"),
        F.split(strip_bom(F.col("text")), "\n").alias("lines"),
    )
    numbered = named.select(
        "file_id", "filename", "received_at", "warehouse", "day",
        F.size("lines").alias("pieces"), F.posexplode("lines").alias("pos", "line"),
    ).withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    strings = ", ".join(f"{c} string" for c in RECEIPT_COLUMNS)
    parsed = numbered.where((F.col("pos") > 0) & (F.col("line") != "")).withColumn("fields", F.from_csv("line", strings, {"escape": '"'}))
    types = {f.name: f.dataType.simpleString() for f in RECEIPTS.fields}
    typed = {c: _typed(c, t) for c, t in types.items()}
    bad = F.lit(False)
    for c in RECEIPT_COLUMNS:
        bad = bad | (F.col(f"fields.{c}").isNotNull() & F.col(c).isNull())
    return parsed.withColumns(typed).withColumn(
        "reason",
        F.when(F.col("pos") == F.col("pieces") - 1, CUT_OFF)
        .when(F.coalesce("po_number", F.lit("")) == "", NO_PO_NUMBER)
        .when(bad | F.col("sku").isNull() | F.col("date").isNull(), BAD_VALUE),
    )


def latest_exports(lines: DataFrame) -> DataFrame:
    """Usable lines of each warehouse's last export of a day, in the columns of the receipts table."""
    usable = lines.where("reason IS NULL")
    exports = usable.groupBy("warehouse", "day", "file_id").agg(F.max("received_at").alias("received_at"))
    order = Window.partitionBy("warehouse", "day").orderBy(F.desc("received_at"), F.desc("file_id"))
    last = exports.withColumn("n", F.row_number().over(order)).where("n = 1").select("file_id")
    return usable.join(last, "file_id", "left_semi").select(RECEIPT_COLUMNS)
