"""Accounts receivable reports: overdue invoices, settlement, aging and roll-forward."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, isnotnull, isnull, lit, when

from tallyfold.functions.basics import descending, fill_null
from tallyfold.functions.dates import (
    timestamp_or_now,
    subtract_interval,
    truncate_timestamp,
)
from tallyfold.functions.money import (
    cast_money_total,
    money_or_zero,
    total,
    sum_or_zero,
)
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.windows import Measure, with_running_aggregates
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import CANCELLED, DRAFT, EXPORT_TIME, PAID, PENDING
from tallyfold.sources.scratch import materialize


def overdue_by_user(
    users: DataFrame, invoices: DataFrame, as_of: datetime | None, days: int
) -> DataFrame:
    """Aggregate invoices pending for more than ``days`` per known user, ignoring payments."""
    is_overdue = (col("status") == PENDING) & (
        col("created_at") < subtract_interval(as_of, days=days)
    )
    overdue = (
        invoices.filter(is_overdue)
        .groupBy("user_id")
        .agg(
            count("*").alias("pending_count"),
            total("amount").alias("pending_total"),
            F.min("created_at").alias("oldest_pending_at"),
        )
    )
    return users.select(col("id").alias("user_id"), "name", "email").join(
        overdue, "user_id"
    )


def overdue_invoices(
    users: DataFrame, invoices: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return users with invoices pending for more than ``days``, largest pending total first."""
    overdue = overdue_by_user(users, invoices, as_of, days)
    return overdue.orderBy(descending("pending_total"), "user_id").drop("user_id")


def invoice_settlement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each invoice's paid and outstanding amounts, settlement time and status conflict flag.

    Refunds can reverse payments, so ``covered_at`` is the first time the invoice was fully paid.
    Invoices and payments are unioned to compute a running total per invoice, which avoids a join.
    """
    charges = invoices.select(
        col("id").alias("invoice_id"),
        lit(False).alias("is_payment"),
        col("amount").alias("billed"),
        when(col("status").isin(PAID, PENDING), col("status") == PAID).alias(
            "said_paid"
        ),
    )
    payment_totals = materialize(
        deduplicate_by_id(payments, "invoice_id", "amount", "created_at")
        .filter(isnotnull("invoice_id"))
        .groupBy("invoice_id", "created_at")
        .agg(count("*").alias("payment_count"), sum_or_zero("amount").alias("paid"))
        .withColumn("is_payment", lit(True))
    )
    entries = with_running_aggregates(
        charges.unionByName(payment_totals, allowMissingColumns=True),
        {"due": Measure.max("billed"), "paid_so_far": Measure.sum("paid")},
        order_by=["is_payment", "created_at"],
        partition_by=["invoice_id"],
    )

    is_fully_paid = col("paid_so_far") >= col("due")
    outstanding = cast_money_total(F.max("billed") - sum_or_zero("paid"))
    return (
        entries.groupBy("invoice_id")
        .agg(
            fill_null(F.sum("payment_count"), 0).alias("payment_count"),
            sum_or_zero("paid").alias("paid_total"),
            outstanding.alias("outstanding"),
            F.min(when(is_fully_paid, col("created_at"))).alias("covered_at"),
            fill_null(F.max("said_paid") == (outstanding > 0), False).alias(
                "status_conflict"
            ),
            every("is_payment").alias("has_no_invoice"),
        )
        .filter(~col("has_no_invoice"))
        .drop("has_no_invoice")
    )


def receivables_aging(
    invoices: DataFrame, payments: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Sum each user's pending invoice balances, net of payments, in 30-day aging buckets."""
    is_before_cutoff = col("created_at") < timestamp_or_now(as_of)
    payment_totals = (
        deduplicate_by_id(payments.filter(is_before_cutoff), "invoice_id", "amount")
        .groupBy(col("invoice_id").alias("id"))
        .agg(total("amount").alias("paid"))
    )
    aging_bucket = (
        when(col("created_at") >= subtract_interval(as_of, days=30), "days_0_30")
        .when(col("created_at") >= subtract_interval(as_of, days=60), "days_30_60")
        .when(col("created_at") >= subtract_interval(as_of, days=90), "days_60_90")
        .otherwise("days_over_90")
    )
    bucket_totals = (
        sum_or_zero(when(col("band") == name, col("open_amount"))).alias(name)
        for name in ("days_0_30", "days_30_60", "days_60_90", "days_over_90")
    )
    return (
        invoices.filter((col("status") == PENDING) & is_before_cutoff)
        .join(payment_totals, "id", "left")
        .withColumns(
            {"open_amount": col("amount") - money_or_zero("paid"), "band": aging_bucket}
        )
        .filter(col("open_amount") > 0)
        .groupBy("user_id")
        .agg(count("*").alias("open_count"), *bucket_totals)
    )


def receivables_rollforward(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return opening and closing balances and invoiced and paid totals per month with activity.

    Draft (unsent) and cancelled invoices are not receivable. These and invoices with a null
    timestamp are excluded along with their payments, as are payments with a null timestamp.
    """
    has_timestamp = isnotnull("created_at")
    is_receivable = isnull("status") | ~col("status").isin(CANCELLED, DRAFT)
    issued_invoices = invoices.filter(has_timestamp & is_receivable)
    issued_ids = issued_invoices.select(col("id").alias("invoice_id"))
    matched_payments = lookup_join(
        payments.filter(has_timestamp), issued_ids, "invoice_id", "left_semi"
    )
    entries = issued_invoices.select(
        "id", "created_at", col("amount").alias("invoiced")
    ).unionByName(
        deduplicate_by_id(matched_payments, "created_at", "amount").withColumnRenamed(
            "amount", "paid"
        ),
        allowMissingColumns=True,
    )
    monthly_totals = entries.groupBy(
        truncate_timestamp("created_at", "month").alias("month")
    ).agg(sum_or_zero("invoiced").alias("invoiced"), sum_or_zero("paid").alias("paid"))
    net_change = col("invoiced") - col("paid")
    closing_balance = F.sum(net_change).over(Window.orderBy("month"))
    return monthly_totals.select(
        "month",
        cast_money_total(closing_balance - net_change).alias("opening_owed"),
        "invoiced",
        "paid",
        cast_money_total(closing_balance).alias("closing_owed"),
    )


def overdue_invoices_query(
    spark: SparkSession, data_dir: str, as_of: datetime | None = EXPORT_TIME, **options
) -> DataFrame:
    """List users with overdue invoices for collections, largest overdue total first."""
    ledger = Ledger(spark, data_dir)
    return overdue_invoices(ledger.users, ledger.invoices, as_of, **options)


def invoice_settlement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's status against the payments received."""
    ledger = Ledger(spark, data_dir)
    return invoice_settlement(ledger.invoices, ledger.payments)


def receivables_aging_query(
    spark: SparkSession, data_dir: str, as_of: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Report each user's outstanding receivables by aging bucket."""
    ledger = Ledger(spark, data_dir)
    return receivables_aging(ledger.invoices, ledger.payments, as_of)


def receivables_rollforward_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly receivables roll-forward to compare collections with billing."""
    ledger = Ledger(spark, data_dir)
    return receivables_rollforward(ledger.invoices, ledger.payments)
