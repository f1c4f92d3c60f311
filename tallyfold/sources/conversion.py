"""Lossless conversion of columns to the ledger's data types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    TimestampType,
    VarcharType,
)

from tallyfold.functions.basics import evaluate_once
from tallyfold.sources.schemas import TEXT, TIME

# Maximum number of decimal digits for each integer type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_STRING_TYPES = (StringType, VarcharType, CharType)
_FLOAT_TYPES = (FloatType, DoubleType)
_TIMESTAMP_PATTERN = (
    r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)


def is_lossless_cast(source_type: DataType, target_field: StructField) -> bool:
    """Return whether every ``source_type`` value can be cast to the target type without loss.

    Integer-to-string casts are allowed only for key columns and produce the decimal digits.
    """
    target_type = target_field.dataType
    if source_type in (target_type, NullType()):
        return True
    if target_type == TEXT:
        is_key = target_field.name == "id" or target_field.name.endswith("_id")
        return (
            isinstance(source_type, _STRING_TYPES)
            or is_key
            and _get_digit_counts(source_type)[1] == 0
        )
    if target_type == TIME:
        return source_type == DateType()
    (digits, scale), (target_digits, target_scale) = _get_digit_counts(
        source_type
    ), _get_digit_counts(target_type)
    if digits is None or scale > target_scale:
        return False
    return (
        digits < target_digits
        if target_type in _INTEGER_PRECISION
        else digits <= target_digits
    )


def converted(
    value: Column, source_type: DataType, target_field: StructField
) -> Column | None:
    """Convert ``value`` to the target type, producing null where the conversion would be lossy.

    Floats use their shortest round-trip decimal, and timezone-aware timestamps use their UTC time.
    Return None if the types are incompatible.
    """
    target_type = target_field.dataType
    if is_lossless_cast(source_type, target_field):
        return value.cast(target_type)
    if isinstance(source_type, _STRING_TYPES):
        return parse_strict(value, target_type)
    if (source_type, target_type) == (TimestampType(), TIME):
        return timestamp_add(
            "MICROSECOND", unix_micros(value), lit("1970-01-01").cast(TIME)
        )
    if not isinstance(source_type, NumericType) or not isinstance(
        target_type, NumericType
    ):
        return None
    if isinstance(source_type, _FLOAT_TYPES):
        return _shortest_decimal(
            value, source_type, _get_digit_counts(target_type)[1]
        ).try_cast(target_type)
    return when(
        value.try_cast(target_type).try_cast(source_type) == value,
        value.try_cast(target_type),
    )


def parse_strict(text: Column, target_type: DataType) -> Column:
    """Parse a plain decimal number or a timestamp with up to six fractional digits.

    Any other input produces null. Spark's built-in cast would also accept whitespace, exponents
    and date-only strings, and would round values.
    """
    if target_type == TIME:
        pattern = _TIMESTAMP_PATTERN
    elif target_type in _INTEGER_PRECISION:
        pattern = "[+-]?[0-9]+"
    else:
        pattern = rf"[+-]?[0-9]+(\.[0-9]{{0,{target_type.scale}}}0*)?"
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(target_type))


def _get_digit_counts(data_type: DataType) -> tuple[int, int] | tuple[None, None]:
    """Return (integer digits, scale) for an exact numeric type, or (None, None) otherwise."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return (
        (_INTEGER_PRECISION[data_type], 0)
        if data_type in _INTEGER_PRECISION
        else (None, None)
    )


def _shortest_decimal(value: Column, source_type: DataType, max_scale: int) -> Column:
    """Return a float's shortest round-trip decimal, or null if its scale exceeds ``max_scale``.

    Before version 19, Java formats some floats with more digits than necessary.
    """
    # Below 10**19, the spacing between adjacent floats has at most this many integer digits.
    max_spacing_digits = 13 if source_type == FloatType() else 4

    def find_shortest(decimal_value: Column) -> Column:
        candidates = (
            bround(decimal_value, scale)
            for scale in range(-max_spacing_digits, max_scale + 1)
        )
        return coalesce(
            *(
                when(candidate.cast(source_type) == value, candidate)
                for candidate in candidates
            )
        )

    return evaluate_once(value.cast("double").try_cast("decimal(30,10)"), find_shortest)
