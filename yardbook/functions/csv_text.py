"""Column expressions that parse CSV text into records and fields.

Spark's CSV reader applies one schema to all files by position. These expressions are for files
that each have their own header. All quantifiers are possessive, so matching never backtracks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?)?+{_UNQUOTED_PATTERN}'


def split_records(text: Column | str) -> Column:
    """Split CSV text into non-empty records at each LF or CRLF outside quotes."""
    pattern = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern)), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        pattern = rf'\A"({_QUOTED_PATTERN})"?'
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        value = F.concat(unescaped, F.regexp_replace(field, pattern, ""))
        return F.when(field.startswith('"'), value).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(record: Column) -> Column:
    """Return true if the record is truncated before its last field's closing quote."""
    return record.contains('"') & record.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_PATTERN}\z'
    )


def first_line(text: Column | str) -> Column:
    """Return the text before the first LF or CRLF."""
    return F.regexp_extract(text, r"\A(?:[^\r\n]++|\r(?!\n))*+", 0)
