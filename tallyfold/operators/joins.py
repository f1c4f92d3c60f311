"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyfold.functions.basics import all_not_null
from tallyfold.operators.sizing import fits_broadcast, get_shuffle_parallelism

_SALT = "_salt"
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Any key beyond this limit holds under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key, on identically named join keys.

    If either side passes Spark's broadcast size check, this is a plain join. Otherwise the hot
    keys of ``facts`` are salted, and only their ``dimension`` rows are replicated for each salt.
    ``how`` is inner, left, left_semi or left_anti. ``match_nulls`` enables null-safe equality.

    Detecting hot keys takes an extra scan of ``facts``. If it is expensive to compute, pass its
    source table as ``skewed_like`` to sample that instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("inner", "left_semi") and not match_nulls:
        facts = facts.filter(all_not_null(*keys))
    can_broadcast = fits_broadcast(dimension) or fits_broadcast(facts)
    salts = {} if can_broadcast else _salts_per_hot_key(skewed_like or facts, keys)
    if not salts:
        return equi_join(facts, dimension, keys, how, match_nulls=match_nulls)

    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    salts_by_hash = create_map(
        *(lit(value) for entry in salts.items() for value in entry)
    )
    salt_count = when(key_hash.isin(*salts), salts_by_hash[key_hash]).otherwise(1)
    # The input partition id spreads identical rows and, unlike rand(), is stable on task retries.
    salt = pmod(xxhash64(*facts.columns, spark_partition_id()), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    salted = facts.withColumn(_SALT, salt), dimension.withColumn(_SALT, all_salts)
    return equi_join(*salted, [*keys, _SALT], how, match_nulls=match_nulls).drop(_SALT)


def full_outer_lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str
) -> DataFrame:
    """Emulate a full outer join, which Spark can neither broadcast nor split on a hot key."""
    unmatched = dimension.join(facts.select(on).distinct(), on, "left_anti")
    return lookup_join(facts, dimension, on, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool,
) -> DataFrame:
    """Join on ``keys`` without salting, keeping the left side's key columns."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether sampling finds a value of ``keys`` with too many rows for one task."""
    return bool(_salts_per_hot_key(df, keys))


def _salts_per_hot_key(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would overload a task to the number of salts it needs."""
    top_keys = (
        facts.select(xxhash64(*keys).alias("key_hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .filter(col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("count"))
    )
    counts = dict(top_keys.take(_MAX_HOT_KEYS + 1))
    sample_size = counts.pop(None, 0)
    # Use a quarter of a task's rows per salt so load stays balanced if several hash to one task.
    rows_per_salt = sample_size / get_shuffle_parallelism(facts) / 4
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in counts.items()
        if count > rows_per_salt
    }
