"""Ordered window functions that scale to large or skewed groups.

A native window sorts each group in one task, which fails for a whole table or a hot key.
`SlicedWindow` splits large groups into slices of consecutive rows, runs a native window in each
slice, and passes carry-over state between slices through a small broadcast table.
The result is identical to that of the native window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reelmart.functions.columns import ColumnOrName, column, fill_null
from reelmart.functions.text import sql_literal
from reelmart.operators.joins import isin_integers, join_lookup
from reelmart.session import estimate_shuffle_partitions

SLICES_PER_PARTITION = 4
MIN_SLICES = 64
MAX_SLICES = 16384
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated one slice at a time.

    `summary` aggregates one slice and may reference the sort key `_position`. `handover` derives each
    slice's carry-over value from its group's summaries. `resume` uses that value to compute each row's result.
    """

    summary: Column
    handover: Callable[[str, WindowSpec], Column]
    resume: Callable[[str, WindowSpec], Column]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row of the group through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group, as a bigint."""
    return SlicedWindowFunction(
        count("*"),
        lambda summary, slice_window: F.sum(summary).over(
            _preceding_frame(slice_window)
        ),
        lambda carry, row_window: fill_null(carry, 0) + F.row_number().over(row_window),
    )


def group_size() -> SlicedWindowFunction:
    """Count the rows in the current row's group."""
    return SlicedWindowFunction(
        count("*"),
        lambda summary, slice_window: F.sum(summary).over(
            _unbounded_frame(slice_window)
        ),
        lambda carry, row_window: coalesce(
            carry, count("*").over(_unbounded_frame(row_window))
        ),
    )


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the cumulative sum through the current row. `value` must be non-null."""
    return SlicedWindowFunction(
        F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            _preceding_frame(slice_window)
        ),
        lambda carry, row_window: fill_null(carry, 0)
        + F.sum(value).over(cumulative_frame(row_window)),
    )


def running_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the cumulative maximum through the current row, ignoring nulls."""
    return SlicedWindowFunction(
        F.max(value),
        lambda summary, slice_window: F.max(summary).over(
            _preceding_frame(slice_window)
        ),
        lambda carry, row_window: greatest(
            carry, F.max(value).over(cumulative_frame(row_window))
        ),
    )


def lag(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the previous row's value, or null for a group's first row. `value` must be non-null."""
    return SlicedWindowFunction(
        max_by(value, "_position"),
        lambda summary, slice_window: F.lag(summary).over(slice_window),
        lambda carry, row_window: coalesce(F.lag(value).over(row_window), carry),
    )


def lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the next row's value, or null for a group's last row. `value` must be non-null."""
    return SlicedWindowFunction(
        min_by(value, "_position"),
        lambda summary, slice_window: F.lead(summary).over(slice_window),
        lambda carry, row_window: coalesce(F.lead(value).over(row_window), carry),
    )


class SlicedWindow:
    """A window specification that splits large groups into slices.

    `order_by` sorts ascending with nulls first and must be unique within each group. The constructor
    runs one aggregation over `df` to choose slice boundaries. These affect only load balancing, not
    the result, so `df` can be any cheap DataFrame with a similar key distribution. The boundaries are
    embedded in the plan as literals, so slicing is deterministic across task retries.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
    ) -> None:
        self._group = list(partition_by)
        self._order = list(order_by)
        keys = [*self._group, *self._order]
        self._position = struct(
            *[column(key).alias(f"key{index}") for index, key in enumerate(keys)]
        )
        group_hash = (
            f"xxhash64({', '.join(['0', *[f'`{name}`' for name in self._group]])})"
        )
        positions = df.select(
            expr(f"{group_hash} AS group_hash"), self._position.alias("position")
        )
        boundaries = _compute_slice_boundaries(positions)
        self._is_cut = isin_integers(
            group_hash, {boundary.group_hash for boundary in boundaries}
        )
        self._search = _binary_search(
            [boundary.position for boundary in boundaries],
            dict(positions.dtypes)["position"],
        )

    def apply(
        self,
        df: DataFrame,
        *,
        same_rows: DataFrame | None = None,
        **functions: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column per window function.

        Rows in split groups are scanned a second time to compute slice summaries. If `df` is expensive to
        compute, pass `same_rows`: a cheaper DataFrame with the same rows and only the required columns.
        """
        slice_key = [*self._group, "_slice"]
        sliced = self.sliced(df)
        summaries = (
            (sliced if same_rows is None else self.sliced(same_rows))
            .filter(self._is_cut)
            .withColumn("_position", self._position)
            .groupBy(*slice_key)
            .agg(
                *[function.summary.alias(name) for name, function in functions.items()]
            )
        )
        slice_window = Window.partitionBy(*self._group).orderBy("_slice")
        carry_columns = {name: f"_carried_{name}" for name in functions}
        carry_values = summaries.select(
            *slice_key,
            *[
                function.handover(name, slice_window).alias(carry_columns[name])
                for name, function in functions.items()
            ],
        )
        row_window = Window.partitionBy(*slice_key).orderBy(*self._order)
        result_columns = {
            name: function.resume(carry_columns[name], row_window)
            for name, function in functions.items()
        }
        # Each boundary adds at most two slices, so the broadcast has at most 2 * MAX_SLICES rows.
        result = join_lookup(
            sliced, broadcast(carry_values), slice_key, "left"
        ).withColumns(result_columns)
        return result.drop(*carry_columns.values(), *({"_slice"} - set(df.columns)))

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice` if missing. Chained `apply` calls on the result share one shuffle and sort."""
        if "_slice" in df.columns:
            return df
        df = df.withColumns(
            {"_position": when(self._is_cut, self._position), "_slice": lit(0)}
        )
        for step in self._search:
            df = df.withColumn("_slice", step)
        return df.drop("_position")


def _compute_slice_boundaries(positions: DataFrame) -> list[Row]:
    """Return up to `MAX_SLICES` sorted, JSON-encoded positions that split large groups evenly.

    Rows are hashed into a fixed number of bins, and the row with the lowest hash in each bin is sampled.
    This gives a uniform, deterministic sample in one pass. Groups with few samples are not split.
    """
    num_bins = SAMPLES_PER_SLICE * min(
        max(SLICES_PER_PARTITION * estimate_shuffle_partitions(positions), MIN_SLICES),
        MAX_SLICES,
    )
    sample_fields = ", ".join(
        f"min_by(position.{key}, draw) AS {key}"
        for key in positions.schema["position"].dataType.names
    )
    samples = (
        positions.selectExpr("*", "xxhash64(position) AS draw")
        .groupBy(expr(f"pmod(draw, {num_bins})"))
        .agg(
            expr("min_by(group_hash, draw) AS group_hash"),
            expr(f"struct({sample_fields}) AS position"),
        )
        .orderBy("position")
        .limit(num_bins)
        .selectExpr("group_hash", "to_json(position) AS position")
    )
    boundaries, sample_counts = [], defaultdict(int)
    for sample in samples.collect():
        if (
            sample_counts[sample.group_hash]
            and sample_counts[sample.group_hash] % SAMPLES_PER_SLICE == 0
        ):
            boundaries.append(sample)
        sample_counts[sample.group_hash] += 1
    return boundaries


def _binary_search(boundaries: Sequence[str], position_type: str) -> list[Column]:
    """Build expressions that set `_slice`, one bit per step, to the number of boundaries <= `_position`.

    A chain of projections supports code generation, whereas a loop in `aggregate` would not.
    """
    steps = []
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = sql_literal(
            f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"
        )
        in_upper_half = f"get(from_json({midpoints}, 'array<{position_type}>'), _slice) <= _position"
        steps.append(expr(f"2 * _slice + if({in_upper_half}, 1, 0)"))
    return steps
