"""Builds review cases for flagged transactions using only the stored replicas."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, struct, when

from tallyfold.functions.basics import all_not_null, fill_null
from tallyfold.functions.money import amount_of_type, money_or_zero
from tallyfold.jobs.layouts import HISTORY_FOLDER
from tallyfold.jobs.ledger_copies import AccountHistoryReplica
from tallyfold.jobs.postings import POSTINGS_FOLDER, PostingsTable, search_postings
from tallyfold.operators.as_of import with_totals_as_of
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.windows import Measure
from tallyfold.session import run_concurrently
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import CREDIT, DEBIT
from tallyfold.sources.scratch import materialize, create_scratch_folder

FOREIGN_REVIEW_PATTERN = {"tags": ["review", "foreign"]}


def with_prior_activity(
    flagged: DataFrame, history: AccountHistoryReplica, days: int
) -> DataFrame:
    """Add each transaction's account activity in the window ``[created_at - days, created_at)``.

    Duplicates count once. A transaction with a null account or timestamp has no prior activity.
    Sums are differences of running totals, so a high-volume account with many cases is still read
    only once.
    """
    windows = flagged.filter(all_not_null("account_id", "created_at")).withColumns(
        {"start": col("created_at") - timedelta(days=days), "end": col("created_at")}
    )
    activity = deduplicate_by_id(
        history.read_spans(windows), "account_id", "amount", "type", "created_at"
    )
    events = activity.select(
        "account_id",
        col("created_at").alias("at"),
        lit(1).alias("one"),
        amount_of_type(CREDIT).alias("credit"),
        amount_of_type(DEBIT).alias("debit"),
        struct("created_at", "id").alias("entry"),
    )
    measures = {
        "count": Measure.sum("one"),
        "credits": Measure.sum("credit"),
        "debits": Measure.sum("debit"),
        "latest": Measure.max("entry"),
    }
    bounds = explode(create_map(lit(-1), "start", lit(1), "end")).alias("sign", "at")
    probes = windows.select("id", "account_id", bounds)
    totals = with_totals_as_of(
        probes, events, measures, "account_id", "at", inclusive=False
    )

    def delta(name: str) -> Column:
        return F.sum(when(col("sign") > 0, col(name)).otherwise(-col(name))).alias(name)

    prior_activity = totals.groupBy("id").agg(
        delta("count"),
        delta("credits"),
        delta("debits"),
        F.max("latest").alias("latest"),
    )
    return flagged.join(prior_activity, "id", "left").select(
        *flagged.columns,
        fill_null("count", 0).alias("prior_count"),
        money_or_zero("credits").alias("prior_credits"),
        money_or_zero("debits").alias("prior_debits"),
        when(col("count") > 0, col("latest.id")).alias("previous_id"),
    )


def build_flagged_transaction_cases(
    transactions: DataFrame,
    folder: str,
    pattern: Any = FOREIGN_REVIEW_PATTERN,
    days: int = 7,
) -> DataFrame:
    """Build a case with prior activity for each transaction whose metadata contains ``pattern``.

    The replicas under ``folder`` are refreshed first. Up-to-date replicas are not rewritten, and
    reads are pruned to the data that may contain the candidates or their accounts.
    """
    spark = transactions.sparkSession
    schema = transactions.schema
    postings = PostingsTable(spark, f"{folder}/{POSTINGS_FOLDER}")
    history = AccountHistoryReplica(spark, f"{folder}/{HISTORY_FOLDER}", schema)
    refresh_funcs = postings.refresh_with_documents, history.refresh
    documents, _ = run_concurrently(
        spark, lambda refresh: refresh(transactions), refresh_funcs
    )
    flagged = materialize(search_postings(postings, documents, pattern))
    return with_prior_activity(flagged, history, days)


def flagged_transaction_cases_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Lists flagged transactions for review, each with its account's prior week of activity."""
    folder = output_dir or create_scratch_folder(spark)
    return build_flagged_transaction_cases(
        Ledger(spark, data_dir).transactions, folder, **options
    )
