"""Clears each account's outflows against its inflows in FIFO order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, struct, when

from tallyfold.functions.basics import all_not_null
from tallyfold.functions.money import cast_money_total, signed_amount, total
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.windows import Measure, with_running_aggregates
from tallyfold.plans.sequences import TIME_ORDER
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import MONEY, Labels
from tallyfold.sources.scratch import materialize


def open_item_clearing(transactions: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Return one row per matched inflow/outflow pair and one per unmatched remainder.

    Rows with a null account, null timestamp, or null or zero amount are dropped, and the rest are
    deduplicated by id.

    Running totals map each side's items to consecutive intervals from 0 to that side's total. An
    inflow and an outflow clear each other by the overlap of their intervals. Every interval start
    begins a new pair, so all pairs are found without a join or a loop, regardless of account size.
    """
    signed = signed_amount(labels)
    valid_df = transactions.filter(
        all_not_null("account_id", "created_at") & (col("amount") != 0)
    )
    flows_df = valid_df.withColumns({"is_inflow": signed > 0, "size": F.abs(signed)})
    side_keys = ["account_id", "is_inflow"]
    items_df = materialize(
        deduplicate_by_id(flows_df, *side_keys, "created_at", "size")
    )

    intervals_df = with_running_aggregates(
        items_df, {"end": Measure.sum("size")}, TIME_ORDER, side_keys
    ).withColumns(
        {
            "start": cast_money_total(col("end") - col("size")),
            "end": cast_money_total("end"),
        }
    )
    # End each side with an unbounded sentinel interval that has a null id.
    sentinels_df = items_df.groupBy(*side_keys).agg(total("size").alias("start"))
    interval = struct("start", "end", "id", "created_at")
    is_inflow = col("is_inflow")
    starts_df = materialize(
        intervals_df.unionByName(sentinels_df, allowMissingColumns=True)
        .groupBy("account_id", "start")
        .agg(
            F.max(when(is_inflow, interval)).alias("new_inflow"),
            F.max(when(~is_inflow, interval)).alias("new_outflow"),
        )
    )
    latest_items = {
        "inflow": Measure.max("new_inflow"),
        "outflow": Measure.max("new_outflow"),
    }
    pairs_df = with_running_aggregates(
        starts_df, latest_items, ["start"], ["account_id"]
    ).select(
        "account_id",
        col("inflow.id").alias("inflow_id"),
        col("outflow.id").alias("outflow_id"),
        col("inflow.created_at").alias("inflow_at"),
        col("outflow.created_at").alias("outflow_at"),
        (least("inflow.end", "outflow.end") - col("start")).cast(MONEY).alias("amount"),
    )
    return pairs_df.filter(isnotnull("amount"))


def open_item_clearing_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Show which transactions make up each account's balance or overdraft."""
    return open_item_clearing(Ledger(spark, data_dir).transactions, **options)
