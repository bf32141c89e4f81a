"""Build pushdown filters from a batch's keys to enable Parquet page skipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from reelmart.operators.windows import SlicedWindow, lead, lag

MAX_RANGES = 64


class KeyRanges:
    """A bounded set of ranges that covers every value of a DataFrame's integer key as tightly as possible.

    Ranges are split at the widest gaps, so each key in a small batch gets its own range. On a table sorted
    by the key, scanning these ranges reads only the pages around those keys. Given an integer `order` column,
    each range also records its minimum value, so that a hot key's older pages can be skipped too.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order: str | None = None,
        max_ranges: int = MAX_RANGES,
    ) -> None:
        keys = df.select(col(key).alias("key")).dropna()
        adjacent_keys = SlicedWindow(keys, [], ["key"]).apply(
            keys.distinct(), before=lag("key"), after=lead("key")
        )
        is_interior = expr("before IS NOT NULL AND after IS NOT NULL")
        gap = expr("double(key) - double(before)")
        boundaries = adjacent_keys.orderBy(is_interior, gap.desc(), "key").take(
            max_ranges
        )
        lower_bounds = sorted(boundary.key for boundary in boundaries)
        upper_bounds = (
            sorted(
                boundary.before
                for boundary in boundaries
                if boundary.before is not None
            )
            + lower_bounds[-1:]
        )
        self._ranges = [
            f"`{key}` >= {low:d}L AND `{key}` <= {high:d}L"
            for low, high in zip(lower_bounds, upper_bounds, strict=True)
        ]
        min_order_exprs = [
            f"min(if({in_range}, {order}, NULL))" for in_range in self._ranges if order
        ]
        self._earliest = (
            df.selectExpr(*min_order_exprs).first() if min_order_exprs else ()
        )

    def condition(self, order_col: str | None = None) -> Column:
        """Match rows whose key is in a range and whose `order_col`, if given, is at least that range's minimum `order`."""
        predicates = self._ranges
        if order_col:
            range_minimums = zip(predicates, self._earliest, strict=True)
            predicates = [
                f"{in_range} AND `{order_col}` >= {min_order:d}L"
                for in_range, min_order in range_minimums
            ]
        return expr(" OR ".join(predicates) or "false")


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range filter that covers every value of an integer key in `df` and supports page skipping."""
    return KeyRanges(df, key).condition()
