"""Forecasts daily transaction volume per industry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    datediff,
    day,
    dayofweek,
    explode,
    last_day,
    lit,
    median,
    percentile,
    sequence,
    try_divide,
    when,
)

from tallyfold.functions.basics import fill_null
from tallyfold.functions.dates import date_of, timestamp_or_now
from tallyfold.plans.trends import account_industries
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import HOLDOUT_START
from tallyfold.sources.scratch import materialize

# Recency weights for the current level stay near 1 until about this age, then decay quickly.
_RECENT_DAYS = 30
# The last days of a month are indexed from month end, because months differ in length.
_MONTH_END_DAYS = 2
# Keeps the day-of-month effect well defined on weekdays that usually have no volume.
_IDLE_FACTOR = 0.01


def forecast_industry_daily_volume(
    companies: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    cutoff: date = HOLDOUT_START,
    days: int = 30,
) -> DataFrame:
    """Return daily forecast and actual transaction counts per industry for ``days`` from ``cutoff``.

    The forecast is the product of the ledger's current level, the day's seasonal factor over the
    full history, and the industry's recent share, so small industries use the global seasonality.
    Level and seasonality are medians and the share is a mean of daily shares, so the forecast
    tracks level shifts and is robust to one-off spikes without capping any counts.
    """
    start = date_of(timestamp_or_now(cutoff))
    offset = col("offset")
    counts = materialize(
        transactions.groupBy(
            "account_id", datediff("created_at", start).alias("offset")
        )
        .count()
        .filter(offset < days)
        .join(account_industries(companies, accounts).dropna(), "account_id")
        .groupBy("industry", "offset")
        .agg(F.sum("count").alias("actual_count"))
    )
    history = counts.filter(offset < 0)
    history_days = history.agg(F.max(-offset)).first()[0] or 1
    calendar = counts.sparkSession.range(-history_days, days, numPartitions=1).select(
        col("id").cast("int").alias("offset"), date_add(start, offset).alias("day")
    )
    volumes = history.groupBy("offset").agg(F.sum("actual_count").alias("volume"))
    daily = calendar.join(volumes, "offset", "left").withColumn(
        "volume", when(offset < 0, fill_null("volume", 0))
    )
    # This has one row per calendar day, so it is safe to broadcast.
    global_forecast = broadcast(_with_expected_volume(_with_seasonality(daily)))
    return (
        history.join(global_forecast, "offset")
        .groupBy("industry")
        .agg(F.sum(col("say") * col("actual_count") / col("volume")).alias("share"))
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .join(global_forecast, "offset")
        .join(counts, ["industry", "offset"], "left")
        .select(
            "industry",
            "day",
            fill_null("actual_count", 0).alias("actual_count"),
            fill_null(col("share") * col("expected"), 0.0).alias("forecast_count"),
        )
    )


def _with_seasonality(daily: DataFrame) -> DataFrame:
    """Add the seasonal factor ``rhythm``: typical volume relative to a centred 31-day average.

    The windows here and in ``_with_expected_volume`` run over only one row per calendar day.
    """
    centred_window = Window.orderBy("offset").rowsBetween(-15, 15)
    month_end_offset = datediff("day", last_day("day"))
    month_day = when(month_end_offset > -_MONTH_END_DAYS, month_end_offset).otherwise(
        day("day")
    )
    weekday_window = Window.partitionBy(dayofweek("day"))
    month_day_window = Window.partitionBy(month_day)
    weekday_factor = (
        fill_null(median("relative").over(weekday_window), 1.0) + _IDLE_FACTOR
    )
    # Each day of the month has few samples, so shrink its effect towards zero based on their noise.
    effect = median("unexplained").over(month_day_window) - 1
    noise = try_divide(
        (3 * median(F.abs(col("unexplained") - 1)).over(Window.partitionBy())) ** 2,
        count("unexplained").over(month_day_window) - 1,
    )
    shrunk_effect = fill_null(try_divide(effect**3, effect**2 + noise), 0.0)
    return (
        daily.withColumn(
            "relative", try_divide("volume", avg("volume").over(centred_window))
        )
        .withColumn("weekday", weekday_factor)
        .withColumn("unexplained", col("relative") / col("weekday"))
        .withColumn("rhythm", col("weekday") * (1 + shrunk_effect))
    )


def _with_expected_volume(daily: DataFrame) -> DataFrame:
    """Compute each day's ``expected`` volume at the current level and its share weight, ``say``."""
    global_window = Window.partitionBy()
    volume = col("volume")
    weight = col("rhythm") / (1 + (col("offset") / _RECENT_DAYS) ** 8)
    level = percentile(
        try_divide(volume, "rhythm"), 0.5, F.round(weight * 1e6).cast("bigint")
    )
    return daily.select(
        "offset",
        "day",
        volume,
        (level.over(global_window) * col("rhythm")).alias("expected"),
        try_divide(weight, F.sum(when(volume > 0, weight)).over(global_window)).alias(
            "say"
        ),
    )


def forecast_industry_daily_volume_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Forecast daily transaction volume per industry for capacity planning."""
    ledger = Ledger(spark, data_dir)
    return forecast_industry_daily_volume(
        ledger.companies, ledger.accounts, ledger.transactions, **options
    )
