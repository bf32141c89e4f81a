"""Change data capture from a series of full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)


def diff_consecutive_snapshots(
    snapshots: DataFrame,
    date_col: str,
    key_cols: Sequence[str],
    dates: DataFrame | None = None,
) -> DataFrame:
    """Return one row per date and key that changed since the previous snapshot.

    `snapshots` must have at most one row per key and date, which bounds each window partition by the
    number of dates. Pass all snapshot dates in `dates` if some snapshots may be empty. The result has
    the date, the key, `previous_date`, and the other columns as structs `before` and `after`, which
    are null where the key was absent.
    """
    date_window = Window.orderBy(date_col)
    calendar = (
        (snapshots if dates is None else dates)
        .select(date_col)
        .distinct()
        .withColumns(
            {
                "_earlier": lag(date_col).over(date_window),
                "_later": lead(date_col).over(date_window),
            }
        )
    )
    key_window = Window.partitionBy(*key_cols).orderBy(date_col)
    values = struct(
        *[name for name in snapshots.columns if name not in (date_col, *key_cols)]
    )
    # The calendar has one row per snapshot date, so it is small enough to broadcast.
    history_df = (
        snapshots.select(date_col, *key_cols, values.alias("_now"))
        .withColumns(
            {
                "_seen": lag(date_col).over(key_window),
                "_then": lag("_now").over(key_window),
                "_seen_next": lead(date_col).over(key_window),
            }
        )
        .join(broadcast(calendar), date_col)
    )

    def build_change_record(
        change_date_col: str, previous_date_col: str, before: Column, after: Column
    ) -> Column:
        return struct(
            col(change_date_col).alias(date_col),
            col(previous_date_col).alias("previous_date"),
            before.alias("before"),
            after.alias("after"),
        )

    current = col("_now")
    previous = expr("if(_seen = _earlier, _then, NULL)")
    upsert_record = when(
        isnotnull("_earlier") & ~current.eqNullSafe(previous),
        build_change_record(date_col, "_earlier", previous, current),
    )
    delete_record = when(
        expr("NOT _seen_next <=> _later"),
        build_change_record("_later", date_col, current, lit(None)),
    )
    return history_df.select(
        *key_cols, inline(array(upsert_record, delete_record))
    ).filter(isnotnull(date_col))
