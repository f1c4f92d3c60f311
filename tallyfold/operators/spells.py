"""Groups a stream of events into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, timestamp_add
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from tallyfold.functions.basics import all_not_null
from tallyfold.functions.dates import (
    EPOCH,
    MICROSECOND,
    timestamp_or_now,
    microseconds_between,
    period_index,
)
from tallyfold.operators.presumming import preaggregate_batches
from tallyfold.sources.schemas import BIGINT, schema_of

# A session holds its first and last event times, in microseconds, and its event count.
_SESSION_SCHEMA = schema_of(first=BIGINT, last=BIGINT, count=BIGINT)
_STATE_SCHEMA = schema_of(spells=ArrayType(ArrayType(BIGINT)))


def sessionize_events(
    events_df: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Emit all sessions for each key that receives an event, no matter how late it arrives.

    Each session has ``first_at``, ``last_at`` and ``txn_count``. Events in a time bucket of length
    ``gap`` always share a session, so tasks first pre-aggregate them into one partial session per
    bucket. State per key therefore grows with the time span rather than the event count.
    """
    gap_micros = gap // MICROSECOND
    schema = StructType([events_df.schema[key_col], *_SESSION_SCHEMA])

    def merge_sessions(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sessions = state.get[0] if state.exists else []
        for batch in batches:
            partials, sessions = (
                sorted([*sessions, *(s.tolist() for s in batch["spell"])]),
                [],
            )
            for first, last, count in partials:
                if sessions and first - sessions[-1][1] <= gap_micros:
                    first, prev_last, prev_count = sessions.pop()
                    last = max(last, prev_last)
                    count = count + prev_count
                sessions.append([first, last, count])
        state.update((sessions,))
        yield pd.DataFrame(
            [[*key, *s] for s in sessions], columns=schema.names, dtype=object
        )

    event_micros = microseconds_between(timestamp_or_now(EPOCH), time_col)
    measures = {"first": "min", "last": "max", "count": "sum"}
    per_event_df = events_df.where(all_not_null(key_col, time_col)).select(
        key_col,
        period_index(time_col, gap),
        event_micros,
        event_micros,
        lit(1).cast(BIGINT),
    )
    partials_df = preaggregate_batches(
        per_event_df.toDF(key_col, "period", *measures), measures
    )
    by_key = partials_df.select(key_col, array(*measures).alias("spell")).groupBy(
        key_col
    )
    sessions_df = by_key.applyInPandasWithState(
        merge_sessions, schema, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    bounds = (
        timestamp_add("MICROSECOND", name, timestamp_or_now(EPOCH))
        for name in ("first", "last")
    )
    return sessions_df.select(key_col, *bounds, "count").toDF(
        key_col, "first_at", "last_at", "txn_count"
    )
