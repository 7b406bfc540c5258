"""Parse raw CSV content into records and fields.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting, but delivered files each
need their own header and validation result. A quote is special only at the start of a field, records end with
LF or CRLF, and backslashes are treated as literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_QUOTED_START = rf'(?:"{INSIDE_QUOTES}"?+)?+'
_UNQUOTED = r"(?:[^,\r\n]+|\r(?!\n))*+"
FIELD = _QUOTED_START + _UNQUOTED
_CLOSED_FIELD = rf'(?:"{INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"


def csv_records(content: Column | str) -> Column:
    """Split CSV content into records, including the header, and strip line endings, the BOM and empty lines."""
    return F.array_remove(
        F.regexp_extract_all(content, F.lit(_BYTE_ORDER_MARK + _RECORD), 1), ""
    )


def csv_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED_START}[^,]*)"), 1
    )


def unquote(field: Column | str) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    quoted_pattern = rf'\A"({INSIDE_QUOTES})"?+'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    value = F.concat(unescaped, F.regexp_replace(field, quoted_pattern, ""))
    return F.coalesce(F.when(F.startswith(field, F.lit('"')), value), field)


def ends_inside_quotes(content: Column | str) -> Column:
    """Check whether content that starts at a record boundary ends in an unterminated quoted field."""
    return ~F.rlike(
        content, F.lit(rf"\A{_CLOSED_FIELD}(?:(?:,|\r?\n){_CLOSED_FIELD})*+\z")
    )


def first_record(content: Column | str) -> Column:
    """Return the first record that ``csv_records`` would yield, or an empty string, without parsing the rest."""
    return F.regexp_extract(content, rf"\A{_BYTE_ORDER_MARK}(?:\r?\n)*+{_RECORD}", 1)


def first_record_length(content: Column | str) -> Column:
    """Return the length of the first record in characters, including its line ending."""
    return F.length(F.regexp_extract(content, rf"\A{_RECORD}", 0))
