"""Segments customers by transaction recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
)

from tallyfold.functions.dates import timestamp_or_now
from tallyfold.functions.money import sum_or_zero
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import EXPORT_TIME
from tallyfold.sources.scratch import materialize

_FEATURE_COLUMNS = ("volume", "txn_count", "idle_days")


def build_customer_features(
    transactions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute each customer's transaction count, absolute volume and idle days before ``as_of``."""
    history = transactions.filter(
        isnotnull("customer_id") & (col("created_at") < timestamp_or_now(as_of))
    )
    return history.groupBy("customer_id").agg(
        count("*").alias("txn_count"),
        sum_or_zero(F.abs("amount")).alias("volume"),
        datediff(timestamp_or_now(as_of), F.max("created_at"))
        .cast("bigint")
        .alias("idle_days"),
    )


def customer_spend_segments(
    transactions: DataFrame, as_of: datetime | None = None, k: int = 4, seed: int = 0
) -> DataFrame:
    """Return each customer's features and one of ``k`` segments, numbered by ascending volume.

    Segments are k-means clusters of the log-transformed features, scaled to unit variance.
    """
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    customers = materialize(build_customer_features(transactions, as_of))
    stddevs = customers.agg(*(stddev_pop(feature) for feature in log_features)).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(1).cast("bigint"))

    scaled = array(
        *(feature / (stddev or 1.0) for feature, stddev in zip(log_features, stddevs))
    )
    features_df = customers.withColumn("features", array_to_vector(scaled))
    model = KMeans(k=k, seed=seed, maxIter=40, tol=0.01, solver="row").fit(features_df)
    centroids = model.clusterCenters()
    by_volume = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(by_volume), col("prediction"))
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def customer_spend_segments_query(
    spark: SparkSession, data_dir: str, as_of: datetime | None = EXPORT_TIME, **options
) -> DataFrame:
    """Segment customers by spending behaviour so each group can be targeted separately."""
    return customer_spend_segments(
        Ledger(spark, data_dir).transactions, as_of, **options
    )
