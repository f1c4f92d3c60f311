"""Promote selected JSON metadata keys to typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from tallyfold.operators.copies import deduplicate_by_id
from tallyfold.operators.json_fields import with_fields
from tallyfold.sources.ledger import Ledger
from tallyfold.sources.scratch import resolve_job_folder
from tallyfold.sources.store import StoredTable


class PromotedField(NamedTuple):
    """A top-level JSON ``key``, its target ``column``, and that column's SQL ``type``."""

    key: str
    column: str
    type: str


COMMON_FIELDS = (
    PromotedField("ref", "ref", "string"),
    PromotedField("attempt", "attempt", "int"),
    PromotedField("fx.rate", "fx_rate", "decimal(18,4)"),
)


def promote_metadata_fields(
    transactions: DataFrame,
    folder: str,
    fields: Sequence[PromotedField] = COMMON_FIELDS,
) -> DataFrame:
    """Write and return each transaction's ``fields``, with a count of type mismatches.

    String and boolean columns accept the matching JSON type, integer columns accept whole numbers
    in range, and decimal columns accept numbers that fit after rounding. Dates and timestamps are
    parsed from strings. Any other value becomes null and adds to ``misfit_count``; a missing key
    or JSON null becomes null without being counted.
    """
    field_specs = {}
    columns = []
    mismatch_count = lit(0).cast("bigint")
    for index, (key, name, type_name) in enumerate(fields):
        type_col = f"kind_{index}"
        text_col = f"text_{index}"
        field_specs |= {type_col: (key, "kind"), text_col: (key, "text")}
        value = _cast_json_value(
            col(type_col), col(text_col), DataType.fromDDL(type_name)
        )
        columns.append(value.alias(name))
        mismatch_count += (isnotnull(text_col) & value.isNull()).cast("bigint")
    extracted_df = with_fields(
        transactions.select("id", "metadata"), "metadata", field_specs
    )
    typed_df = deduplicate_by_id(
        extracted_df.select("id", *columns, mismatch_count.alias("misfit_count"))
    )
    table = StoredTable(transactions.sparkSession, folder, typed_df.schema)
    table.replace(typed_df)
    return table.read()


def _cast_json_value(json_type: Column, text: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, or null on a mismatch. Numeric ``text`` has no redundant zeros."""
    if isinstance(data_type, IntegralType):
        is_compatible = (json_type == "number") & ~text.contains(".")
    elif isinstance(data_type, FractionalType):
        # Only numbers that underflow every numeric type still have a negative exponent here.
        text = when(text.contains("e-"), "0").otherwise(text)
        is_compatible = (json_type == "number") & (
            F.abs(text.try_cast(data_type)) < float("inf")
        )
    elif isinstance(data_type, BooleanType):
        is_compatible = json_type == "boolean"
    else:
        is_compatible = json_type == "string"
    return when(
        is_compatible,
        text if isinstance(data_type, StringType) else text.try_cast(data_type),
    )


def promote_metadata_fields_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Promote frequently used metadata to columns for cheaper queries, and count type mismatches."""
    folder = resolve_job_folder(spark, output_dir, "promoted_metadata")
    return promote_metadata_fields(
        Ledger(spark, data_dir).transactions, folder, **options
    )
