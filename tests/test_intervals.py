from __future__ import annotations

from reelmart.operators.intervals import count_distinct_in_window


def test_distinct_count_scales_to_hot_key_without_range_join(spark):
    # One window start and one event per second. A range join would compare ten billion pairs.
    events_df = spark.range(100_000).selectExpr(
        "id", "1 AS key", "timestamp_seconds(id) AS at", "id % 5000 AS member"
    )
    counts_df = count_distinct_in_window(
        events_df, events_df, "key", "at", "id", "member", seconds=7200
    )
    assert (
        counts_df.filter(
            "members = least(5000, 100000 - id) AND first_event = at"
        ).count()
        == 100_000
    )


def test_window_includes_start_and_excludes_end(spark):
    window_starts_df = spark.range(8, 22).selectExpr(
        "id", "1 AS key", "timestamp_seconds(id) AS at"
    )
    events_df = spark.sql("SELECT 1 AS key, 7 AS member, timestamp_seconds(20) AS at")
    rows = count_distinct_in_window(
        window_starts_df, events_df, "key", "at", "id", "member", seconds=10
    ).collect()
    assert sorted(row.id for row in rows if row.members == 1) == list(range(11, 21))
    assert sorted(row.id for row in rows if row.first_event is None) == [8, 9, 10, 21]
