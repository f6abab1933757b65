"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

EDI_INBOX = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

#: Which files were ever loaded for a purchase order.
PO_FILES = T.StructType([T.StructField("po_number", T.StringType()), T.StructField("filename", T.StringType())])

INVOICE_LINES = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("total", T.DecimalType(18, 2)),
        T.StructField("description", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("measure_unit", T.StringType()),
    ]
)
INVOICE_LINE_COLUMNS = [f.name for f in INVOICE_LINES.fields]

RECEIPTS = T.StructType(
    [
        T.StructField("po_number", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("measure_unit", T.StringType()),
        T.StructField("uom_quantity", T.IntegerType()),
        T.StructField("received", T.IntegerType()),
        T.StructField("remaining", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
    ]
)
RECEIPT_COLUMNS = [f.name for f in RECEIPTS.fields]

RECEIPT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

RECEIPT_REJECTS = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Receipt exports that cannot be used.
RECEIPT_FILE_REJECTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Distinct lines of each good receipt export.
_SNAPSHOT = [T.StructField("warehouse", T.StringType()), T.StructField("snapshot_day", T.DateType())]
EXPORT_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *_SNAPSHOT,
        *RECEIPTS.fields,
        T.StructField("copies", T.LongType()),
    ]
)
RECEIPT_HISTORY = T.StructType(
    [
        *_SNAPSHOT,
        *RECEIPTS.fields,
        T.StructField("copies", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

# One row per finding ever reported.
FINDINGS_LEDGER = T.StructType(
    [
        T.StructField("po_number", T.StringType()),
        T.StructField("finding", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("edi_date", T.DateType()),
        T.StructField("edi_measure_unit", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("po_date", T.DateType()),
        T.StructField("po_measure_unit", T.StringType()),
        T.StructField("first_run", T.DateType()),
        T.StructField("last_run", T.DateType()),
        T.StructField("runs", T.LongType()),
        T.StructField("diff", T.DecimalType(28, 2)),
    ]
)

# One row per ingest run.
INGEST_LOG = T.StructType(
    [T.StructField("run_date", T.DateType())]
    + [
        T.StructField(c, T.LongType())
        for c in ("files", "already_loaded", "rejected", "no_items", "loaded", "lines_appended", "superseded")
    ]
)

# Rejects of streamed arrivals: one arrival of a name is told from another
# by its arrival time.
STREAM_REJECTS = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

# The 20 report columns in report order, with the header each one carries in
# the report file.
FINDINGS = T.StructType(
    [
        T.StructField("po_number", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("finding", T.StringType()),
        T.StructField("edi_date", T.DateType()),
        T.StructField("po_date", T.DateType()),
        T.StructField("sku", T.StringType()),
        T.StructField("edi_measure_unit", T.StringType()),
        T.StructField("po_measure_unit", T.StringType()),
        T.StructField("po_uom_quantity", T.IntegerType()),
        T.StructField("edi_qty", T.LongType()),
        T.StructField("po_received", T.LongType()),
        T.StructField("po_remaining", T.LongType()),
        T.StructField("po_qty", T.LongType()),
        T.StructField("edi_unit_price", T.DoubleType()),
        T.StructField("po_unit_price", T.DoubleType()),
        T.StructField("edi_total", T.DecimalType(18, 2)),
        T.StructField("po_real_total", T.DecimalType(18, 2)),
        T.StructField("diff", T.DecimalType(18, 2)),
        T.StructField("diff_pct", T.DoubleType()),
        T.StructField("filename", T.StringType()),
    ]
)
FINDING_COLUMNS = [f.name for f in FINDINGS.fields]

REPORT_HEADERS = [
    "PO",
    "Status",
    "Findings",
    "EDI Date",
    "Etail Date",
    "SKU",
    "EDI Measurement",
    "Etail Measurement",
    "Etail UOM Quantity",
    "EDI Qty",
    "Etail Received",
    "Etail Remaining",
    "Etail Qty",
    "EDI Unit Price",
    "Etail Unit Price",
    "EDI Amount",
    "Etail Real Amount",
    "Difference",
    "Difference %",
    "EDI Files",
]

# Grouping keys of the two sides of the match and of a matched pair.
INVOICE_GROUP_KEYS = ["po_number", "sku", "date", "measure_unit"]
RECEIPT_GROUP_KEYS = ["po_number", "status", "sku", "date", "measure_unit"]
PAIR_KEYS = [
    "po_number",
    "sku",
    "date",
    "measure_unit",
    "po_status",
    "po_sku",
    "po_date",
    "po_measure_unit",
]
