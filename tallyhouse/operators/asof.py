"""As-of join: match each event to the latest preceding history row with the same key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, checkpoint


def join_latest_before(
    events: DataFrame,
    history: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    tie_break: Sequence[Column],
) -> DataFrame:
    """Add ``match``: the latest history row with the same join key strictly before each event.

    The match is null if that row precedes the event by more than ``tolerance``, or if the event's
    key or timestamp is null. ``time_col`` must be a ``timestamp_ntz`` column in both inputs.
    ``events`` is read several times.

    Events and history are unioned into one timeline instead of joined pairwise. The timeline has
    at most one row of each kind per key and timestamp, and is partitioned by key and day to spread
    hot keys across tasks.
    """
    event_times = events.select(*key_cols, time_col).dropna()
    day = F.col(time_col).cast("date")
    with Scratch(events.sparkSession) as scratch:
        event_keys = scratch.checkpoint(event_times.select(*key_cols).distinct())
        deduped_history = dedup_latest(
            lookup_join(history, event_keys, key_cols, "semi"),
            [*key_cols, time_col],
            tie_break,
        )
        candidates = deduped_history.select(
            *key_cols, time_col, F.struct(*history.columns).alias("match")
        )
        timeline = scratch.checkpoint(
            union_by_name([candidates, event_times.distinct()]).withColumn("_day", day)
        )

        latest_match = F.max_by("match", F.col("match")[time_col]).alias("match")
        daily_window = Window.partitionBy(*key_cols).orderBy("_day")
        carried_forward = (
            timeline.groupBy(*key_cols, "_day")
            .agg(latest_match)
            .withColumn("match", _previous_match(daily_window))
        )
        # Carried-forward rows have null timestamps and sort first. On ties, events precede history.
        intraday_window = Window.partitionBy(*key_cols, "_day").orderBy(
            time_col, F.col("match").isNotNull()
        )
        within_tolerance = F.col(time_col) - F.col("match")[time_col] <= F.lit(
            tolerance
        )
        matches = checkpoint(
            union_by_name([timeline, carried_forward])
            .withColumns(
                {
                    "_is_event": F.col("match").isNull(),
                    "match": _previous_match(intraday_window),
                }
            )
            .filter(F.col("_is_event") & within_tolerance)
            .select(*key_cols, time_col, "match")
        )
    return lookup_join(events, matches, [*key_cols, time_col]).select(
        *events.columns, "match"
    )


def _previous_match(window: WindowSpec) -> Column:
    return F.last("match", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
