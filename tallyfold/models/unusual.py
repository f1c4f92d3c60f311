"""Computes an anomaly score for each transaction relative to its account's profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tallyfold.functions.basics import fill_null
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.json_fields import with_fields
from tallyfold.operators.windows import with_ntile
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import materialize

_BAND_HOURS = 4
_BANDS = [f"band_{band}" for band in range(24 // _BAND_HOURS)]
_PROFILE_STAT_COLUMNS = ["rows", "sizes", "size_sum", "size_squares", *_BANDS]
# Weight of the global prior in each account's profile, as a pseudocount of transactions.
_PRIOR_ROWS = 10
# Log amounts (the "size" column) are modelled with a near-normal Student's t-distribution.
_DEGREES_OF_FREEDOM = 30
_MIN_VARIANCE = 0.01


def unusual_transaction_scores(transactions: DataFrame) -> DataFrame:
    """Score how anomalous each transaction's amount, time of day and channel are for its account.

    Each component is a leave-one-out negative log-likelihood, so a row cannot bias its own account
    baseline, and ``score`` is their sum. Accounts with little history rely mostly on the global
    prior. A null amount or timestamp contributes zero. Transactions are deduplicated by id.
    """
    with_channel = with_fields(
        transactions, "metadata", {"channel": ("channel", "string")}
    )
    output_cols = ("account_id", "amount", "created_at", "channel")
    df = materialize(deduplicate_by_id(with_channel, *output_cols))
    df = df.withColumns(
        {
            "size": log1p(F.abs("amount")),
            "band": floor(hour("created_at") / _BAND_HOURS),
        }
    )
    profiles, global_stats = _build_profiles(df)

    components = {
        "amount_surprise": _amount_anomaly_score(global_stats),
        "time_surprise": _time_anomaly_score(global_stats),
        "channel_surprise": _categorical_anomaly_score(
            col("channel_rows"),
            col("rows"),
            col("channel_overall") / max(global_stats.rows, 1),
        ),
    }
    return (
        lookup_join(df, profiles, ["account_id", "channel"], match_nulls=True)
        .select(
            "id",
            *output_cols,
            *(fill_null(score, 0).alias(name) for name, score in components.items()),
        )
        .withColumn("score", sum(col(name) for name in components))
    )


def unusual_score_dispute_rates(
    transactions: DataFrame,
    disputes: DataFrame,
    bands: int = 20,
    reason: str = "unauthorised",
) -> DataFrame:
    """Count transactions disputed for ``reason`` per score band, numbered from the highest scores.

    Bands are equal-sized quantiles, which shows how many disputes a review of the top scores would
    catch and helps choose a threshold. A transaction with multiple disputes is counted once.
    """
    scores = materialize(unusual_transaction_scores(transactions).select("id", "score"))
    dispute_counts = (
        disputes.filter(col("reason") == reason).groupBy("transaction_id").count()
    )
    return (
        with_ntile(scores, "band", bands, ["score", "id"], reverse=True)
        .join(dispute_counts.withColumnRenamed("transaction_id", "id"), "id", "left")
        .groupBy("band")
        .agg(
            F.min("score").alias("lowest_score"),
            count("*").alias("txn_count"),
            count("count").alias("disputed_count"),
        )
    )


def _build_profiles(df: DataFrame) -> tuple[DataFrame, Row]:
    """Compute profile statistics per account and channel, plus global statistics for the ledger."""
    per_channel = materialize(
        df.groupBy("account_id", "channel").agg(
            count("*").alias("rows"),
            count("size").alias("sizes"),
            F.sum("size").alias("size_sum"),
            F.sum(col("size") ** 2).alias("size_squares"),
            *(
                count_if(col("band") == band).alias(name)
                for band, name in enumerate(_BANDS)
            ),
        )
    )
    sums = [fill_null(F.sum(name), 0).alias(name) for name in _PROFILE_STAT_COLUMNS]
    sum_sq_dev = col("size_squares") - try_divide(col("size_sum") ** 2, "sizes")
    pooled_variance = try_divide(
        F.sum(sum_sq_dev), F.sum(greatest(col("sizes") - 1, lit(0)))
    )
    variance = greatest(pooled_variance, lit(_MIN_VARIANCE)).alias("variance")
    per_account = per_channel.groupBy("account_id").agg(*sums)
    global_stats = per_account.agg(*sums, variance).first()
    channel_totals = per_channel.groupBy("channel").agg(
        F.sum("rows").alias("channel_overall")
    )
    profiles = per_channel.select(
        "account_id", "channel", col("rows").alias("channel_rows")
    )
    profiles = lookup_join(profiles, channel_totals, "channel", match_nulls=True)
    enriched = lookup_join(
        profiles, per_account, "account_id", match_nulls=True, skewed_like=per_channel
    )
    return materialize(enriched), global_stats


def _amount_anomaly_score(global_stats: Row) -> Column:
    log_amount = col("size")
    other_count = col("sizes") - 1
    other_sum = col("size_sum") - log_amount
    sum_sq_dev = (
        col("size_squares")
        - log_amount**2
        - other_sum**2 / greatest(other_count, lit(1))
    )
    # Accounts differ far more in mean than in variance, so the mean's prior has a weight of one row.
    mean = (other_sum + global_stats.size_sum / max(global_stats.sizes, 1)) / (
        other_count + 1
    )
    variance = (F.abs(sum_sq_dev) + _PRIOR_ROWS * global_stats.variance) / (
        other_count + _PRIOR_ROWS
    )
    squared_distance = (log_amount - mean) ** 2 / (
        variance * (1 + 1 / (other_count + 1))
    )
    score = (
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_distance / _DEGREES_OF_FREEDOM)
    )
    return when(log_amount.isNotNull(), score)


def _time_anomaly_score(global_stats: Row) -> Column:
    global_count = max(sum(global_stats[name] for name in _BANDS), 1)
    priors = lit([global_stats[name] / global_count for name in _BANDS])
    band = col("band").cast("int")
    total_count = sum(col(name) for name in _BANDS)
    return _categorical_anomaly_score(
        get(array(*_BANDS), band), total_count, get(priors, band)
    )


def _categorical_anomaly_score(
    category_count: Column, total_count: Column, prior: Column
) -> Column:
    """Return the smoothed negative log-likelihood from per-account counts that include this row."""
    return log(
        (total_count - 1 + _PRIOR_ROWS) / (category_count - 1 + _PRIOR_ROWS * prior)
    )


def unusual_transaction_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores to prioritise transactions for review."""
    return unusual_transaction_scores(Ledger(spark, data_dir).transactions)


def unusual_score_dispute_rates_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Evaluate how well anomaly scores predict later disputes on partner transactions."""
    ledger = Ledger(spark, data_dir)
    partner_transactions = ledger.read("partner_transactions")
    disputes = ledger.read("disputes")
    return unusual_score_dispute_rates(partner_transactions, disputes, **options)
