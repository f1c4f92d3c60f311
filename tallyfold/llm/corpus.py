"""Helpers for reading corpus tables and for keying, deduplicating and filtering documents."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, xxhash64

from tallyfold.llm.sieve import approx_isin


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_reference_sql(name: str) -> str:
    """Load ``sql/NAME.sql``, a brute-force reference query in the DuckDB dialect."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_key(documents: DataFrame, *extra_cols: str) -> Column:
    """Build a compact, non-null join key that only duplicate rows share.

    The key covers the id, the text and ``extra_cols``, so results join back to the correct row even
    when ids are null or reused.
    """
    content_hash = xxhash64(*(documents[name] for name in ("text", *extra_cols)))
    # Materialized keys have nullable fields. Matching that schema avoids a cast and shuffle in joins.
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return struct(documents["doc_id"], content_hash).cast(
        f"struct<doc_id: {id_type}, content: long>"
    )


def deduplicate_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Return one row per distinct ``key``, with the original columns in the ``document`` struct.

    Nesting avoids collisions with the caller's column names. Rows are partially deduplicated before
    the shuffle, and a downstream join on ``key`` reuses that shuffle.
    """
    keyed = documents.select(key.alias("key"), struct("*").alias("document"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.withColumn("turn", row_number).filter(col("turn") == 1).drop("turn")


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``document_key`` is not in the ``key`` column of ``keys``.

    ``keys`` should be materialized. Rows ruled out by the id prefilter, normally the vast majority,
    bypass the join and its shuffle.
    """
    is_candidate = approx_isin(documents["doc_id"], keys.select("key.doc_id"))
    key_matches = document_key(documents) == keys["key"]
    return documents.filter(~is_candidate).union(
        documents.filter(is_candidate).join(keys, key_matches, "left_anti")
    )
