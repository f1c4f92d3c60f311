"""Mixes data sources according to target weights that change during training.

A source's schedule defines its weight at evenly spaced training positions, linearly interpolated in
between. The integral of the schedule determines how many words the source supplies in total, and
the integral up to a position how many it should have supplied by then. Inverting this cumulative
demand maps a document's offset within its source to its training position.

Only ids and sizes are sorted, in slices, so a source of any size is distributed over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyfold.llm.corpus import document_key, deduplicate_by_key, read_table
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.windows import (
    Measure,
    with_row_number,
    with_running_aggregates,
)
from tallyfold.sources.scratch import materialize

# Adds a ``schedule``, an array of two or more weights, to a table with one row per ``source``.
Scheduler = Callable[[DataFrame], DataFrame]

# Mean weights of 5, 2 and 1. The mix starts broad and shifts toward the highest-weighted sources.
SHARPENING_SCHEDULES = ((3.0, 5.0, 7.0), (2.0, 2.0, 2.0), (1.5, 1.0, 0.5))


def round_robin_scheduler(schedules: Sequence[Sequence[float]]) -> Scheduler:
    """Assign ``schedules`` round-robin to sources in code-point order, nulls last."""
    schedule_array = array(*map(_validate_schedule, schedules))

    def assign_schedules(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, "turn", ["source"])
        schedule = get(schedule_array, ((col("turn") - 1) % len(schedules)).cast("int"))
        return numbered.withColumn("schedule", schedule).drop("turn")

    return assign_schedules


def per_source_scheduler(schedules: dict[str | None, Sequence[float]]) -> Scheduler:
    """Assign schedules by source name. Unlisted sources are excluded from the mix."""
    schedule = _validate_schedule((0, 0))
    for name, weights in schedules.items():
        schedule = when(
            col("source").eqNullSafe(name), _validate_schedule(weights)
        ).otherwise(schedule)
    return lambda sources: sources.withColumn("schedule", schedule)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, up to ``max_epochs`` per source.

    A source's shortfall is redistributed to the others by weight. Without a ``scheduler``,
    ``SHARPENING_SCHEDULES`` are assigned round-robin. ``seed`` sets the order within each source.
    """

    scheduler: Scheduler | None = None
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError("a mix needs a budget of 0 or more and at least one epoch")


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute the sampling plan, with one output row per input row.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``readings``. Sizes and
    targets count words delimited by ASCII whitespace. Each entry in ``readings`` is one use of the
    document: its zero-based ``epoch``, its training ``position`` from 0 to 1, and the number of
    words ``taken``. All words are taken, except in the entry where a source reaches its target.

    Null or empty texts are never sampled. A null source is its own source. Duplicate rows and rows
    with a null id are separate documents. Extra columns are ignored. The result is deterministic.
    """
    return _plan_by_key(documents, config).drop("key")


def build_training_order(
    documents: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return a full document row per ``readings`` entry of ``plan_mix``, range-sorted by position.

    Adds ``epoch``, ``position`` and ``taken``, replacing any existing columns with those names. Rows
    with the same id, text and source are assumed to be identical.
    """
    readings = materialize(
        _plan_by_key(documents, config).select("key", inline("readings"))
    )
    deduplicated = deduplicate_by_key(documents, document_key(documents, "source"))
    added_cols = ["epoch", "position", "taken"]
    input_cols = [name for name in documents.columns if name.lower() not in added_cols]
    ordered = lookup_join(readings, deduplicated, "key").orderBy(
        "position", "key", "epoch"
    )
    return ordered.select(
        *(col("document")[name].alias(name) for name in input_cols), *added_cols
    )


def source_mixing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the training mix takes from each document, ordered by first use."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"))
    words_taken = aggregate(
        "readings.taken", lit(0).cast("long"), lambda total, n: total + n
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
        array_min("readings.position").alias("first_position"),
        array_max("readings.position").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def _plan_by_key(documents: DataFrame, config: MixConfig) -> DataFrame:
    key = document_key(documents, "source")
    word_count = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
    doc_sizes = materialize(
        documents.select(
            key.alias("key"),
            "doc_id",
            "source",
            word_count.cast("long").alias("size"),
            xxhash64(lit(config.seed), key).alias("lot"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    scheduled = (config.scheduler or round_robin_scheduler(SHARPENING_SCHEDULES))(
        sources
    )
    targets = _with_targets(
        scheduled.withColumn("demand", _cumulative_integrals(col("schedule"))), config
    )

    offsets = with_running_aggregates(
        doc_sizes, {"queue_end": Measure.sum("size")}, ["lot", "doc_id"], ["source"]
    )
    joined = lookup_join(
        offsets, targets, "source", match_nulls=True, skewed_like=doc_sizes
    )
    readings = transform(
        sequence(lit(0), lit(config.max_epochs - 1)), _build_epoch_entry
    )
    non_empty_readings = F.filter(readings, lambda entry: entry["taken"] > 0).alias(
        "readings"
    )
    return joined.select(
        "key", "doc_id", "source", "size", "source_size", "target", non_empty_readings
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, a word count proportional to each source's weight and capped at its supply.

    Sources are exhausted in order of supply per unit of weight. Assuming that exactly the sources
    before a given one are exhausted gives a candidate rate for the rest; the true rate is the maximum.
    """
    supply = col("source_size") * config.max_epochs
    weight = element_at("demand", -1)
    sources = materialize(sources.withColumn("dry_at", try_divide(supply, weight)))
    total_words, total_supply = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, supply))
    ).first()
    suffix_sums = with_running_aggregates(
        sources.filter(weight > 0),
        {"later_supply": Measure.sum(supply), "later_weight": Measure.sum(weight)},
        ["dry_at", "source"],
        reverse=True,
    )
    remaining_budget = (
        config.budget * (total_words or 0) - (total_supply or 0) + col("later_supply")
    )
    rate = (
        suffix_sums.agg(F.max(remaining_budget / col("later_weight"))).first()[0] or 0.0
    )
    return sources.withColumn("target", least(supply.cast("double"), weight * rate))


def _validate_schedule(schedule: Sequence[float]) -> Column:
    if len(schedule) < 2 or min(schedule) < 0:
        raise ValueError("a schedule needs two or more weights, none of them negative")
    return array(*(lit(float(weight)) for weight in schedule))


def _cumulative_integrals(schedule: Column) -> Column:
    """Integrate the schedule from the start of training to each point (trapezoidal rule)."""
    n_segments = size(schedule) - 1

    def append_area(areas: Column, i: Column) -> Column:
        segment_area = (get(schedule, i - 1) + get(schedule, i)) / 2 / n_segments
        return array_append(areas, element_at(areas, -1) + segment_area)

    return aggregate(sequence(lit(1), n_segments), array(lit(0.0)), append_area)


def _build_epoch_entry(epoch: Column) -> Column:
    start = epoch * col("source_size") + col("queue_end") - col("size")
    quota = F.round("target").cast("long")
    words_taken = least("size", quota - start)
    position = when(
        words_taken > 0, _position_at_share((start + words_taken / 2) / quota)
    )
    return struct(
        epoch.alias("epoch"), position.alias("position"), words_taken.alias("taken")
    )


def _position_at_share(share: Column) -> Column:
    """Return the training position at which a source reaches ``share`` (> 0) of its total demand."""
    schedule = col("schedule")
    demand = col("demand")
    n_segments = size(schedule) - 1
    target_area = share * element_at(demand, -1)
    segment = size(F.filter(demand, lambda area: area < target_area)) - 1
    remainder = (target_area - get(demand, segment)) * n_segments
    intercept = get(schedule, segment)
    slope = get(schedule, segment + 1) - get(schedule, segment)
    # Solve intercept * x + slope * x**2 / 2 = remainder, in a form that also holds for zero slope.
    sqrt_discriminant = sqrt(
        greatest(intercept * intercept + 2 * slope * remainder, lit(0.0))
    )
    return (segment + 2 * remainder / (intercept + sqrt_discriminant)) / n_segments
