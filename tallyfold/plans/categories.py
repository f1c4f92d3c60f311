"""Category hierarchy reports: structure, spend rollups and unreachable categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfold.functions.basics import ascending, fill_null
from tallyfold.functions.money import money_or_zero, total
from tallyfold.operators.forest import resolve_ancestors
from tallyfold.operators.joins import lookup_join
from tallyfold.plans.activity import account_activity_summary
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import materialize


def root_categories(categories: DataFrame) -> DataFrame:
    """Return the categories that have no parent."""
    return categories.filter(col("parent_id").isNull())


def top_level_categories(categories: DataFrame) -> DataFrame:
    """Return roots and their direct children as report headings, without a full traversal."""
    roots_df = root_categories(categories)
    root_ids_df = roots_df.select(col("id").alias("parent_id"))
    children_df = lookup_join(categories, root_ids_df, "parent_id", "left_semi")
    level = col("parent_id").isNotNull().cast("bigint")
    return roots_df.unionByName(children_df).withColumn("level", level)


def category_hierarchy(categories: DataFrame) -> DataFrame:
    """Return every category reachable from a root, with its level, ordered by level and name."""
    hierarchy_df = categories.join(resolve_ancestors(categories).levels(), "id")
    return hierarchy_df.orderBy("level", ascending("name"), "id")


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Return a closure table pairing every reachable category with itself and each ancestor."""
    closure_df = resolve_ancestors(categories).ancestors()
    return closure_df.select(
        col("id").alias("category_id"),
        col("ancestor").alias("ancestor_id"),
        "distance",
        (col("distance") == col("level")).alias("is_root"),
    )


def category_spend_rollup(
    categories: DataFrame, customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each reachable category's direct spend and the total spend of its subtree.

    A transaction takes its category from the customer whose id matches its ``account_id``.
    """
    direct_spend_df = materialize(
        account_activity_summary(transactions)
        .join(customers.withColumnRenamed("id", "account_id"), "account_id")
        .groupBy(col("category").alias("id"))
        .agg(total("total").alias("total"), F.sum("txn_count").alias("txn_count"))
    )
    hierarchy = resolve_ancestors(categories)
    return (
        hierarchy.levels()
        .join(
            direct_spend_df.select("id", col("total").alias("own_total")), "id", "left"
        )
        .join(hierarchy.subtree_sums(direct_spend_df), "id", "left")
        .select(
            col("id").alias("category_id"),
            money_or_zero("own_total").alias("own_total"),
            money_or_zero("total").alias("subtree_total"),
            fill_null("txn_count", 0).alias("subtree_count"),
        )
    )


def unreachable_categories(categories: DataFrame) -> DataFrame:
    """Return categories unreachable from any root, with the missing parent or cycle responsible."""
    return resolve_ancestors(categories).unreachable()


def root_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the root of each category tree."""
    return root_categories(Ledger(spark, data_dir).categories)


def top_level_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top two levels of categories, for use as report headings."""
    return top_level_categories(Ledger(spark, data_dir).categories)


def category_hierarchy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category with its depth in the hierarchy."""
    return category_hierarchy(Ledger(spark, data_dir).categories)


def category_ancestors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table used to select a category's subtree with a simple join."""
    return category_ancestors(Ledger(spark, data_dir).categories)


def category_spend_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend to every level of the category hierarchy."""
    ledger = Ledger(spark, data_dir)
    return category_spend_rollup(
        ledger.categories, ledger.customers, ledger.transactions
    )


def unreachable_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invalid parent references that exclude categories from reports."""
    return unreachable_categories(Ledger(spark, data_dir).categories)
