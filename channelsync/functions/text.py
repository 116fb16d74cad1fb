"""Text expressions: CSV records and fields, global ids, numbers and base64.

Message bodies arrive as one string per message. Records are cut out with one regular
expression and numbered with ``posexplode``, which keeps each record's position in its
file; Spark's CSV reader would lose it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV record: a run of quoted sections (which may span lines) and unquoted characters
# other than line ends. A quote that never closes runs to the end of the body.
RECORD_PATTERN = r'(?:"[^"]*+"|"[^"]*+\z|[^"\r\n]++)++'

# One field, preceded by its comma: a quoted field with doubled quotes, or plain text.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*+)'

# Quoted sections, removed before counting quotes that remain open.
QUOTED_PATTERN = r'"(?:[^"]|"")*+"'

# The unquoted text of a record has an odd number of quotes when one never closes.
_QUOTE = '"'


def split_records(body: Column) -> Column:
    """Array of the CSV records of a body, in file order, without their line ends."""
    return F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)


def quotes_balanced(record: Column) -> Column:
    """True when every quote that opens in the record also closes."""
    quotes = F.length(record) - F.length(F.replace(record, F.lit(_QUOTE), F.lit("")))
    return (quotes % 2) == 0


def unquote(field: Column) -> Column:
    """Text of one CSV field: surrounding quotes removed and doubled quotes undone."""
    quoted = field.startswith(_QUOTE) & field.endswith(_QUOTE) & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0)))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit(_QUOTE))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of the field texts of one balanced CSV record ('' for empty fields)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def csv_field(value: Column) -> Column:
    """One output field with minimal quoting; null becomes the empty field."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit(_QUOTE), F.replace(text, F.lit(_QUOTE), F.lit('""')), F.lit(_QUOTE))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(*values: Column) -> Column:
    """One CSV record (without line end) from the given columns."""
    return F.concat_ws(",", *[csv_field(v) for v in values])


def csv_header(names: list[str]) -> str:
    return ",".join(names)


def gid_number(gid: Column) -> Column:
    """The integer after the last '/' of a global id such as gid://shop/Kind/42."""
    return F.substring_index(gid, "/", -1).try_cast("bigint")


def base64_text(text: Column) -> Column:
    """Standard padded base64 of the UTF-8 text, on one line."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def decimal_or_null(text: Column, precision: int, scale: int) -> Column:
    """The text read as a decimal number, or null when blank or not a number."""
    return F.trim(text).try_cast(f"decimal({precision},{scale})")


def truncated_quantity(text: Column) -> Column:
    """A quantity text as a whole number truncated toward zero; blank is 0, junk is null."""
    exact = F.regexp_replace(F.trim(text), r"^([+-]?\d*\.\d{9})\d+$", "$1")  # a cast would round these digits
    number = exact.try_cast("decimal(38,9)").try_cast("bigint")
    return F.when(F.coalesce(F.trim(text), F.lit("")) == "", F.lit(0).cast("bigint")).otherwise(number)
