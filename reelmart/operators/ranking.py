"""Ranking over whole tables and over groups of any size.

Null is treated as the highest value: it sorts first in descending order and last in ascending order.

Ranks shared by ties depend only on the distinct values, so they are computed on a table of those values,
which the caller joins back to the rows. This suits low-cardinality columns such as scores, prices and
counts, regardless of row count. Row numbers, which break ties, use a sliced window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    expr,
    greatest,
    lit,
    when,
)

from reelmart.functions.columns import ColumnOrName
from reelmart.functions.numbers import percentage
from reelmart.operators.joins import join_lookup
from reelmart.operators.windows import (
    SlicedWindow,
    group_size,
    row_number,
    cumulative_frame,
)

TIE_COUNT_COLUMN = "tied_rows"


def desc_sort_keys(*numeric_cols: str) -> list[Column]:
    """Return sort keys for a sliced window that order numeric columns descending, with nulls first."""
    return [-col(name) for name in numeric_cols]


def desc_window(
    order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*map(desc_nulls_first, order_by))


def dense_rank(order_by: Sequence[str], partition_by: Sequence[str] = ()) -> Column:
    """Return the dense rank in descending order. Intended for aggregated tables."""
    return F.dense_rank().over(desc_window(order_by, partition_by)).cast("long")


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of the columns, with their row counts in `tied_rows`."""
    return df.groupBy(*columns).agg(count("*").alias(TIE_COUNT_COLUMN))


def percentile(value_col: str) -> Column:
    """Return the percentage of other rows that are strictly lower, or 0 for a single row. Use on `value_counts` output."""
    lower_count = F.sum(TIE_COUNT_COLUMN).over(
        cumulative_frame(Window.orderBy(asc_nulls_last(value_col)))
    ) - col(TIE_COUNT_COLUMN)
    other_count = F.sum(TIE_COUNT_COLUMN).over(Window.partitionBy()) - 1
    return percentage(lower_count, greatest(other_count, lit(1)))


def get_top_k_per_group(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top `k` rows per group, including all ties, with their rank in `rank_col`."""
    preceding_count = F.sum(TIE_COUNT_COLUMN).over(
        cumulative_frame(desc_window(order_by, partition_by))
    ) - col(TIE_COUNT_COLUMN)
    ranks = (
        value_counts(df, *partition_by, *order_by)
        .withColumn(rank_col, preceding_count + 1)
        .filter(col(rank_col) <= k)
    )
    return join_lookup(df, ranks.drop(TIE_COUNT_COLUMN), [*partition_by, *order_by])


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    sort_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. `order_by` must end in a unique key.

    `sort_keys_df` is an optional DataFrame with the same rows that is cheaper to compute; it needs only the sort keys.
    """
    window = SlicedWindow(
        df if sort_keys_df is None else sort_keys_df, partition_by, order_by
    )
    return window.apply(df, same_rows=sort_keys_df, **{output_col: row_number()})


def tile_end_sql(tile: int | str, row_count: str, num_tiles: int) -> str:
    """Return SQL for the last row position in a tile. The first tiles each take one remainder row."""
    return f"(({tile}) * ({row_count} DIV {num_tiles}) + least({tile}, {row_count} % {num_tiles}))"


def tile_for_position(position: str, row_count: str, num_tiles: int) -> Column:
    """Return the 1-based tile number for a 1-based row position."""
    return expr(
        " + ".join(
            f"int({position} > {tile_end_sql(tile, row_count, num_tiles)})"
            for tile in range(num_tiles)
        )
    )


def with_ntile(
    df: DataFrame,
    output_col: str,
    num_tiles: int,
    order_by: Sequence[ColumnOrName],
    sort_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Split the ordered rows into evenly sized tiles numbered from 1, equivalent to a global `ntile`."""
    window = SlicedWindow(df if sort_keys_df is None else sort_keys_df, [], order_by)
    numbered_df = window.apply(
        df, same_rows=sort_keys_df, _place=row_number(), _rows=group_size()
    )
    return numbered_df.withColumn(
        output_col, tile_for_position("_place", "_rows", num_tiles)
    ).drop("_place", "_rows")


def compute_exact_quantiles(
    df: DataFrame, value_col: str, partition_by: Sequence[str], **percentiles: int
) -> DataFrame:
    """Compute exact quantiles per group: the smallest value with at least the given percentage of rows at or below it."""
    group_window = Window.partitionBy(*partition_by)
    counts = value_counts(
        df.filter(col(value_col).isNotNull()), *partition_by, value_col
    ).withColumns(
        {
            "_reached": F.sum(TIE_COUNT_COLUMN).over(
                cumulative_frame(group_window.orderBy(value_col))
            ),
            "_rows": F.sum(TIE_COUNT_COLUMN).over(group_window),
        }
    )
    return counts.groupBy(*partition_by).agg(
        *[
            F.min(
                when(col("_reached") * 100 >= col("_rows") * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ]
    )
