"""Compare invoice amounts with users' point-in-time balances."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from tallyfold.functions.basics import all_not_null
from tallyfold.functions.dates import timestamp_or_now
from tallyfold.functions.money import money_or_zero, signed_amount
from tallyfold.operators.as_of import with_totals_as_of
from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.windows import Measure
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.schemas import EXPORT_TIME, Labels


def invoice_payer_funds(
    invoices: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime | None = None,
    days: int = 30,
    labels: Labels = Labels(),
) -> DataFrame:
    """Return the user's funds when each invoice is issued and when it is due, ``days`` later.

    Funds are the cumulative signed amount of deduplicated transactions across the user's accounts.
    ``funds_at_due`` is null if the due time is after ``as_of``. ``could_pay`` indicates whether
    ``funds_at_due`` covers the invoice. Invoices with a null user or timestamp are excluded.
    """
    account_holders = accounts.select(col("id").alias("account_id"), "user_id")
    valid_txns = transactions.filter(all_not_null("account_id", "amount", "created_at"))
    signed_txns = valid_txns.withColumns(
        {"movement": signed_amount(labels), "at": col("created_at")}
    )
    deduplicated = deduplicate_by_id(signed_txns, "account_id", "movement", "at")
    user_txns = lookup_join(
        deduplicated, account_holders, "account_id", skewed_like=valid_txns
    )

    issued_at = col("created_at")
    due_at = col("created_at") + timedelta(days=days)
    invoice_columns = ["invoice_id", "user_id", "amount", "status"]
    lookup_times = posexplode(
        array(issued_at, when(due_at <= timestamp_or_now(as_of), due_at))
    ).alias("step", "at")
    lookups = invoices.withColumnRenamed("id", "invoice_id").select(
        *invoice_columns, lookup_times
    )
    events = user_txns.select("user_id", "at", "movement")
    funds_measure = Measure.sum("movement")
    balances = with_totals_as_of(
        lookups, events, {"funds": funds_measure}, "user_id", "at", inclusive=True
    )
    funds_at_issue, funds_at_due = (
        F.max(when(col("step") == step, money_or_zero("funds"))) for step in (0, 1)
    )
    return (
        balances.groupBy(*invoice_columns)
        .agg(funds_at_issue.alias("funds_at_issue"), funds_at_due.alias("funds_at_due"))
        .withColumn("could_pay", col("funds_at_due") >= col("amount"))
    )


def invoice_payer_funds_query(
    spark: SparkSession, data_dir: str, as_of: datetime | None = EXPORT_TIME, **options
) -> DataFrame:
    """Report whether users had sufficient funds to pay each invoice when it was due."""
    ledger = Ledger(spark, data_dir)
    tables = ledger.invoices, ledger.accounts, ledger.transactions
    return invoice_payer_funds(*tables, as_of, **options)
