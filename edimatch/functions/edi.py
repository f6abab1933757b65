"""Column expressions for X12 documents: segments, elements, typed fields.

A document is a run of segments ended by ``~`` whose elements are separated
by ``*``; element 0 is the segment tag. Everything here is a built-in Spark
expression, so parsing runs inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_TERMINATOR = "~"
ELEMENT_SEPARATOR_REGEX = "[*]"
BYTE_ORDER_MARK = "\ufeff"

HEADER_TAG = "BIG"
ITEM_TAG = "IT1"

# Element values the extraction accepts.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
DATE_TEXT = r"^[0-9]{8}$"
DATE_FORMAT = "yyyyMMdd"


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.when(
        text.startswith(BYTE_ORDER_MARK), text.substr(F.lit(2), F.length(text))
    ).otherwise(text)


def split_keep_empty(text: Column, separator_regex: str) -> Column:
    """Split keeping empty pieces; an empty text gives one empty piece."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.split(text, separator_regex, -1))


def segments_of(text: Column) -> Column:
    """Segments of a document: CR and LF removed, split on ``~``, no limit."""
    return split_keep_empty(F.translate(text, "\r\n", ""), SEGMENT_TERMINATOR)


def header_count(text: Column) -> Column:
    """Number of header segments, without splitting the document."""
    return F.regexp_count(F.translate(text, "\r\n", ""), F.lit(rf"(?:^|~){HEADER_TAG}(?=[*~]|\z)"))


def elements_of(segment: Column) -> Column:
    """Elements of one segment, split on ``*`` keeping empty pieces."""
    return split_keep_empty(segment, ELEMENT_SEPARATOR_REGEX)


def element(elements: Column, index: int) -> Column:
    """Element ``index`` or NULL when the segment is shorter."""
    return F.get(elements, index)


def parse_date(text: Column) -> Column:
    """Eight digits forming a real ``yyyyMMdd`` date, else NULL."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, DATE_FORMAT))


def parse_int(text: Column) -> Column:
    """Optional sign and digits within the 32-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Empty means 0; otherwise a plain decimal rounded half up to 4 places."""
    return F.when(text == "", F.lit(0).cast("decimal(18,4)")).when(
        text.rlike(DECIMAL_TEXT), text.try_cast("decimal(18,4)")
    )
