"""Calendar arithmetic on timezone-naive timestamps.

Spark's ``date_trunc`` and ``unix_micros`` use the session time zone, which shifts timestamps that
fall in a daylight-saving gap. This module uses the session time zone only to get the current time.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    add_months,
    dayofweek,
    hour,
    lit,
    localtimestamp,
    make_dt_interval,
    make_interval,
    month,
    pmod,
    trunc,
    year,
)

from tallyfold.functions.basics import ColumnOrName, column, integer_divide
from tallyfold.sources.schemas import TIME

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_or_now(value: date | datetime | None) -> Column:
    """Return ``value`` as a timestamp literal, or the current session time if it is None."""
    if value is None:
        return localtimestamp()
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"ledger times have no zone, but {value} has one")
    return lit(value.isoformat()).cast(TIME)


def get_session_time(spark: SparkSession) -> datetime:
    """Return the current session time, to the second, so all steps of a job can share it."""
    return (
        spark.range(1).select(timestamp_or_now(None)).first()[0].replace(microsecond=0)
    )


def subtract_interval(
    as_of: datetime | None, *, years: int = 0, months: int = 0, days: int = 0
) -> Column:
    """Subtract an interval from ``as_of``, keeping the time of day and clamping to month end."""
    return timestamp_or_now(as_of) - make_interval(
        lit(years), lit(months), days=lit(days)
    )


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of ``timestamp``."""
    return column(timestamp).cast("date")


def truncate_timestamp(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate ``timestamp`` to the start of its hour, day, month or year."""
    if unit == "hour":
        return truncate_timestamp(timestamp, "day") + make_dt_interval(
            hours=hour(timestamp)
        )
    if unit == "day":
        return date_of(timestamp).cast(TIME)
    if unit in ("month", "year"):
        return trunc(date_of(timestamp), unit).cast(TIME)
    raise ValueError(f"cannot truncate to {unit!r}")


def extract_date_part(timestamp: ColumnOrName, field: str) -> Column:
    """Extract the year, month, day_of_week (0 for Sunday to 6 for Saturday) or hour."""
    extractors = {
        "year": year,
        "month": month,
        "day_of_week": lambda value: dayofweek(value) - 1,
        "hour": hour,
    }
    if field not in extractors:
        raise ValueError(f"cannot extract {field!r}")
    return extractors[field](timestamp).cast("bigint")


def months_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the number of whole calendar months from January 1970 to ``timestamp``."""
    return (year(timestamp) - EPOCH.year) * 12 + month(timestamp) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Convert a ``months_since_epoch`` value to the timestamp at the start of that month."""
    return add_months(lit(EPOCH.date()), month_index).cast(TIME)


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return integer_divide(column(end) - column(start), lit(MICROSECOND))


def period_index(
    timestamp: ColumnOrName, duration: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the period index of ``timestamp``, with period 0 starting at ``origin``."""
    offset_micros = microseconds_between(timestamp_or_now(origin), timestamp)
    period_micros = lit(max(duration // MICROSECOND, 1))
    return integer_divide(
        offset_micros - pmod(offset_micros, period_micros), period_micros
    )
