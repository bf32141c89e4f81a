"""Assign each row of an ordered document to its section."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from reelmart.operators.grouping import union_by_name
from reelmart.operators.windows import SlicedWindow, running_max
from reelmart.sources.scratch import materialize


def forward_fill_headings(
    df: DataFrame,
    document_col: str,
    order_col: str,
    is_heading: Column,
    heading_value: Column,
) -> DataFrame:
    """Return the rows under a heading, with the nearest preceding `heading_value` in their document as `heading`.

    The forward fill uses a sliced window, so its cost does not depend on the number of headings.
    """
    headings = materialize(
        df.filter(is_heading).select(
            document_col, order_col, heading_value.alias("heading")
        )
    )
    combined_df = union_by_name(
        [
            df.filter(~is_heading),
            headings.selectExpr(
                document_col, order_col, f"struct({order_col}, heading) AS _own"
            ),
        ]
    )
    filled_df = SlicedWindow(df, [document_col], [order_col]).apply(
        combined_df, _nearest=running_max("_own")
    )
    return filled_df.filter("_own IS NULL AND _nearest IS NOT NULL").select(
        *df.columns, "_nearest.heading"
    )
