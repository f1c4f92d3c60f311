"""Customer and seller rankings. Spend sums amounts without applying a credit or debit sign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from tallyfold.functions.basics import all_not_null
from tallyfold.functions.dates import extract_date_part
from tallyfold.functions.money import total
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.ranking import filter_top_ranks
from tallyfold.operators.windows import with_ntile, with_percentiles, with_rank
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import materialize


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Return each customer's total spend."""
    return transactions.groupBy("customer_id").agg(total("amount").alias("total_spend"))


def spend_percentiles(transactions: DataFrame) -> DataFrame:
    """Return each customer's total spend, relative rank and percentile among all customers."""
    totals = materialize(customer_totals(transactions))
    return with_percentiles(totals, "total_spend", tie_break="customer_id")


def customer_spend_quartiles(transactions: DataFrame, n: int = 4) -> DataFrame:
    """Assign customers to ``n`` equal-sized buckets in ascending order of total spend."""
    totals = materialize(customer_totals(transactions))
    return with_ntile(totals, "quartile", n, ["total_spend", "customer_id"])


def spend_quartile_migration(transactions: DataFrame) -> DataFrame:
    """Count customers for each year-over-year spend quartile transition.

    Quartile 0 represents a year with no recorded spend for the customer.
    """
    yearly_spend = (
        transactions.filter(all_not_null("customer_id", "amount", "created_at"))
        .groupBy(extract_date_part("created_at", "year").alias("year"), "customer_id")
        .agg(total("amount").alias("spend"))
    )
    quartiles = with_ntile(
        materialize(yearly_spend), "quartile", 4, ["spend", "customer_id"], ["year"]
    )

    # Explode each customer-year into the transitions it starts and ends to avoid a full outer self-join.
    is_from_year = col("year") == col("from_year")
    transitions = (
        quartiles.withColumn("from_year", explode(array(col("year") - 1, "year")))
        .groupBy("from_year", "customer_id")
        .agg(
            F.max(when(is_from_year, col("quartile")).otherwise(0)).alias(
                "from_quartile"
            ),
            F.max(when(~is_from_year, col("quartile")).otherwise(0)).alias(
                "to_quartile"
            ),
        )
        .groupBy("from_year", "from_quartile", "to_quartile")
        .agg(count("*").alias("customer_count"))
    )
    year_window = Window.partitionBy("from_year")
    has_both_years = (F.max("from_quartile").over(year_window) > 0) & (
        F.max("to_quartile").over(year_window) > 0
    )
    return (
        transitions.withColumn("both_used", has_both_years)
        .filter("both_used")
        .drop("both_used")
    )


def top_customers_by_category(
    transactions: DataFrame,
    customers: DataFrame,
    n: int = 3,
    join_key: str = "account_id",
) -> DataFrame:
    """Return customers with the ``n`` highest distinct totals in each category, including ties.

    Each transaction's category is looked up by joining its ``join_key`` column to ``customers.id``.
    """
    facts = transactions.select(col(join_key).alias("id"), "customer_id", "amount")
    spend = facts.groupBy("id", "customer_id").agg(total("amount").alias("total"))
    totals = (
        lookup_join(spend, customers.select("id", "category"), "id", skewed_like=facts)
        .groupBy("category", "customer_id")
        .agg(total("total").alias("total"))
    )
    return filter_top_ranks(totals, "total", n, ["category"])


def seller_rank(seller_sales: DataFrame) -> DataFrame:
    """Rank sellers by sales descending, nulls first, with gaps after ties."""
    return with_rank(seller_sales, "rank", ["sales"], reverse=True)


def seller_dense_rank(seller_sales: DataFrame) -> DataFrame:
    """Rank sellers by sales descending, nulls first, without gaps after ties."""
    return with_rank(seller_sales, "rank", ["sales"], reverse=True, dense=True)


def customer_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total spend per customer."""
    return customer_totals(Ledger(spark, data_dir).transactions)


def spend_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's spend percentile."""
    return spend_percentiles(Ledger(spark, data_dir).transactions)


def customer_spend_quartiles_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Segment customers into equal-sized spend buckets."""
    return customer_spend_quartiles(Ledger(spark, data_dir).transactions, **options)


def spend_quartile_migration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year spend quartile transitions, including new and churned customers."""
    return spend_quartile_migration(Ledger(spark, data_dir).transactions)


def top_customers_by_category_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report the top customers by spend in each category."""
    ledger = Ledger(spark, data_dir)
    return top_customers_by_category(ledger.transactions, ledger.customers, **options)


def seller_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's sales rank, with gaps after ties."""
    return seller_rank(Ledger(spark, data_dir).seller_sales)


def seller_dense_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's sales rank, without gaps after ties."""
    return seller_dense_rank(Ledger(spark, data_dir).seller_sales)
