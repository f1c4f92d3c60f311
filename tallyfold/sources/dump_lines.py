r"""Serialize and parse tab-delimited database dump lines, with ``\N`` as the null marker."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    isnull,
    lit,
    nullif,
    replace,
    rpad,
    size,
    split,
    split_part,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from tallyfold.functions.basics import fill_null
from tallyfold.sources.conversion import parse_strict
from tallyfold.sources.schemas import TEXT, TIME

_NULL_MARKER = r"\N"
# Characters that must be escaped in string fields, in addition to the backslash.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
# Databases also emit these escape sequences, so accept them when parsing.
_ACCEPTED_ESCAPES = _ESCAPES | {"\b": r"\b", "\f": r"\f", "\v": r"\v"}


def serialize_row(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` to a dump line without a line terminator."""
    fields = (
        fill_null(_serialize_field(col(field.name), field.dataType), _NULL_MARKER)
        for field in schema
    )
    return concat_ws("\t", *fields)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` into the columns in ``schema``, recording the first error in ``problem``."""
    raw_fields = col("_fields")
    columns = {}
    errors = [when(size(raw_fields) != len(schema), "wrong number of fields")]
    for index, field in enumerate(schema):
        name = field.name
        text = nullif(get(raw_fields, index), lit(_NULL_MARKER))
        is_text = field.dataType == TEXT
        columns[name] = (
            _unescape_field(text) if is_text else parse_strict(text, field.dataType)
        )
        errors.append(when(text.isNotNull() & isnull(name), f"bad value for {name}"))
    parsed_df = lines_df.withColumn("_fields", split("line", "\t")).withColumns(columns)
    return parsed_df.withColumn("problem", coalesce(*errors)).drop("_fields")


def _serialize_field(value: Column, data_type: DataType) -> Column:
    text = value.cast(TEXT)
    if data_type == TIME:
        date_time, fraction = (split_part(text, lit("."), lit(part)) for part in (1, 2))
        return concat(date_time, lit("."), rpad(fraction, 6, "0"))
    return _replaced(text, {"\\": r"\\"} | _ESCAPES) if data_type == TEXT else text


def _unescape_field(text: Column) -> Column:
    """Unescape a string field, returning null if it contains an unknown escape sequence."""
    escape_to_char = {
        escape: character for character, escape in _ACCEPTED_ESCAPES.items()
    }
    parts = transform(
        split(text, r"\\\\"), lambda part: _replaced(part, escape_to_char)
    )
    is_valid = ~exists(parts, lambda part: part.contains("\\"))
    return when(~text.contains("\\"), text).when(is_valid, array_join(parts, "\\"))


def _replaced(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )
