"""String expressions whose semantics differ from the closest Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat_ws,
    format_string,
    raise_error,
    regexp_extract,
    when,
)

from tallyfold.functions.basics import ColumnOrName, column

# An optionally signed sequence of ASCII digits, with optional surrounding ASCII whitespace.
_INTEGER_PATTERN = r"\A\s*+([+-]?[0-9]++)\s*+\z"


def upper(text: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode's default mapping, regardless of executor locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def lower(text: ColumnOrName) -> Column:
    """Convert to lowercase using Unicode's default mapping, regardless of executor locale."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def concat_non_null(*cols: ColumnOrName) -> Column:
    """Concatenate the columns, skipping nulls instead of propagating them as ``concat`` does."""
    return concat_ws("", *cols)


def to_integer(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``text`` as a 32-bit integer without rounding, truncation or overflow wraparound.

    Invalid input returns null, or fails the job if ``strict``, regardless of ANSI mode. Null input
    always returns null.
    """
    text = column(text)
    parsed = regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")
    if not strict:
        return parsed
    parse_error = raise_error(format_string("not a 32-bit integer: '%s'", text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))
