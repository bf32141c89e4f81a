"""Distinct counts over time windows, without a range join between windows and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    greatest,
    isnotnull,
    lag,
    timestamp_micros,
    unix_micros,
)

from reelmart.functions.times import SECOND_MICROS
from reelmart.operators.grouping import union_by_name
from reelmart.operators.windows import SlicedWindow, running_max, running_sum
from reelmart.sources.scratch import materialize


def count_distinct_in_window(
    window_starts: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    window_id_col: str,
    member_col: str,
    seconds: int,
) -> DataFrame:
    """Count the distinct members with an event for the same key in the `seconds` from each window start.

    Returns `window_id_col`, `key`, `time_col`, `members` and `first_event`. A range join would pair every
    window of a hot key with every event. Instead, each member emits +1 and -1 deltas for the intervals of
    start times it counts towards, and a single sweep in descending time order sums the deltas.
    """
    window_micros = seconds * SECOND_MICROS
    event_times = events.select(key, member_col, unix_micros(time_col).alias("at"))
    event_markers = event_times.selectExpr(key, "at", "0 AS step", "true AS is_event")
    deltas = (
        union_by_name(
            [
                _build_interval_deltas(event_times, key, member_col, window_micros),
                event_markers,
            ]
        )
        .groupBy(key, "at")
        .agg(F.sum("step").alias("step"), bool_or("is_event").alias("is_event"))
    )
    sweep_points = materialize(
        union_by_name(
            [
                deltas,
                window_starts.selectExpr(
                    window_id_col, key, f"unix_micros({time_col}) AS at", "0 AS step"
                ),
            ]
        )
    )
    running_totals = SlicedWindow(
        sweep_points, [key], [-col("at"), window_id_col]
    ).apply(
        sweep_points,
        members=running_sum("step"),
        nearest=running_max(expr("if(is_event, -at, NULL)")),
    )
    return running_totals.filter(isnotnull(window_id_col)).select(
        window_id_col,
        key,
        timestamp_micros("at").alias(time_col),
        "members",
        expr("if(members > 0, timestamp_micros(-nearest), NULL)").alias("first_event"),
    )


def _build_interval_deltas(
    event_times: DataFrame, key: str, member_col: str, window_micros: int
) -> DataFrame:
    """Emit +1 at the upper bound and -1 at the lower bound of each interval of start times a member counts towards.

    Events less than one window length apart form a single interval, so only the first and last event in each
    window-sized time bucket matter. This bounds a member's window partition by time range, not event count.
    """
    time_buckets = event_times.groupBy(
        key, member_col, expr(f"at - pmod(at, {window_micros})")
    ).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    previous_event_time = lag("last").over(
        Window.partitionBy(key, member_col).orderBy("last")
    )
    intervals = time_buckets.withColumn(
        "after", greatest(previous_event_time, col("first") - window_micros)
    )
    return intervals.selectExpr(key, "stack(2, last, 1, after, -1) AS (at, step)")
