"""Stream-stream join that matches payments to invoices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, pmod, sequence

from tallyfold.functions.basics import all_not_null
from tallyfold.operators.presumming import deduplicate_within_batches
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import resolve_job_folder
from tallyfold.sources.store import StoredTable
from tallyfold.streaming.runner import StreamJob, start_append_stream

TERM_DAYS = 30
SALT_BUCKETS = 4


def payments_within_term(
    invoices: DataFrame,
    payments: DataFrame,
    days: int = TERM_DAYS,
    lanes: int = SALT_BUCKETS,
) -> DataFrame:
    """Return deduplicated payments made between the invoice time and ``days`` later, inclusive.

    The join key is salted: each invoice is replicated to ``lanes`` buckets and each payment is
    hashed to one, so an invoice with very many payments is spread over that many tasks.
    """
    exploded_salt = explode(sequence(lit(0), lit(lanes - 1)))
    salted_invoices = (
        invoices.filter(isnotnull("created_at"))
        .select("id", "user_id", "created_at", exploded_salt)
        .toDF("invoice_id", "user_id", "invoiced_at", "lane")
    )
    salted_payments = (
        deduplicate_within_batches(
            payments.filter(all_not_null("invoice_id", "created_at"))
        )
        .dropDuplicates(["id"])
        .select(
            "id", "invoice_id", "amount", "created_at", pmod(F.hash("id"), lit(lanes))
        )
        .toDF("payment_id", "invoice_id", "amount", "paid_at", "lane")
    )
    term_start = col("invoiced_at")
    return (
        salted_payments.join(salted_invoices, ["invoice_id", "lane"])
        .filter(col("paid_at").between(term_start, term_start + timedelta(days=days)))
        .select(
            "payment_id", "invoice_id", "user_id", "amount", "invoiced_at", "paid_at"
        )
    )


def stream_invoice_payment_matches(
    invoices: DataFrame,
    payments: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    days: int = TERM_DAYS,
    lanes: int = SALT_BUCKETS,
) -> StreamJob:
    """Append each ``payments_within_term`` match once both the payment and invoice have arrived.

    Either side can be arbitrarily late, so the join keeps both in state indefinitely.
    Resuming with different ``days`` or ``lanes`` would lose matches, so it raises an error.
    """
    StoredTable(invoices.sparkSession, folder).hold_terms(days=days, lanes=lanes)
    return start_append_stream(
        payments_within_term(invoices, payments, days, lanes), folder, trigger_interval
    )


def stream_invoice_payment_matches_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Record on-time payments as they arrive."""
    ledger = Ledger(spark, data_dir)
    invoices = ledger.stream("invoices")
    payments = ledger.stream("payments")
    folder = resolve_job_folder(spark, output_dir, "invoice_payment_matches")
    return stream_invoice_payment_matches(
        invoices, payments, folder, **options
    ).result()
