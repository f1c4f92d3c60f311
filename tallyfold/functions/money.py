"""Exact decimal arithmetic on monetary amounts, with no conversion to floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, try_mod, when

from tallyfold.functions.basics import ColumnOrName, column, fill_null
from tallyfold.sources.schemas import MONEY_TOTAL, Labels


def signed_amount(labels: Labels = Labels()) -> Column:
    """Return the amount for credits, and the negated amount for any other type, including null."""
    return when(col("type") == labels.credit, col("amount")).otherwise(-col("amount"))


def amount_of_type(label: str, otherwise: int | None = None) -> Column:
    """Return the amount if the transaction type equals ``label``, else ``otherwise``."""
    return when(col("type") == label, col("amount")).otherwise(otherwise)


def cast_money_total(value: ColumnOrName) -> Column:
    """Cast ``value`` to the decimal type used for all monetary totals."""
    return column(value).cast(MONEY_TOTAL)


def money_or_zero(value: ColumnOrName) -> Column:
    """Cast ``value`` to ``MONEY_TOTAL``, replacing null with 0."""
    return cast_money_total(fill_null(value, 0))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning null if there are none."""
    return cast_money_total(F.sum(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return money_or_zero(F.sum(value))


def exceeds_ratio(
    value: ColumnOrName, base: ColumnOrName, ratio: float | Decimal
) -> Column:
    """Check whether ``value`` is strictly greater than ``ratio`` times ``base``."""
    return column(value) > column(base) * lit(Decimal(str(ratio)))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or null for a zero divisor, regardless of ANSI mode."""
    return column(dividend) / nullif(column(divisor), lit(0))


def amount_per_unit(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Divide an amount by a 32-bit quantity, rounding half away from zero to six decimal places."""
    # Avoid double rounding: a quotient is first rounded to its own scale, which could turn ...4999
    # into a tie. The cast raises that scale to 19, enough to tell any such quotient from a tie.
    return safe_divide(column(amount).cast("decimal(24,8)"), quantity).cast(
        "decimal(22,6)"
    )


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change, or null if ``previous`` is 0.

    The result is rounded half away from zero to two decimal places.
    """
    scaled_delta = (column(current) - column(previous)) * 100
    base = column(previous)
    # Totals have no spare precision, so truncate the delta to give an exact quotient at scale 3.
    truncated_delta = scaled_delta - try_mod(scaled_delta, base * lit(Decimal("0.001")))
    return cast_money_total(safe_divide(truncated_delta, base))
