"""Sliced windows and ranks must match Spark's native window functions and split skewed groups across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_first,
    ntile,
    spark_partition_id,
)

from reelmart.operators.ranking import (
    desc_sort_keys,
    with_row_number,
    with_ntile,
    get_top_k_per_group,
)
from reelmart.operators.windows import (
    SlicedWindow,
    lead,
    lag,
    row_number,
    running_max,
    running_sum,
)
from tests.comparison import collect_row_counts
from tests.execution import LARGE_DATA_SETTINGS


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where a third have key 7 and a third a null key. IDs cluster near zero, with a long tail."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key",
        "if(id < 5900, id, id * id * id * id) AS id",
        "nullif(pmod(hash(id), 5), 0) AS score",
        "pmod(hash(id, 1), 100) - 50 AS amount",
    )


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("probed", ["true", "id < 300", "false"])
def test_sliced_window_matches_native_window_regardless_of_slice_boundaries(
    skewed, group, probed
):
    sliced_window = SlicedWindow(
        skewed.filter(probed), group, [*desc_sort_keys("score"), "id"]
    )
    actual_df = sliced_window.apply(
        skewed,
        n=row_number(),
        total=running_sum("amount"),
        top=running_max("score"),
        before=lag("id"),
        after=lead("id"),
    )
    native_window = Window.partitionBy(*group).orderBy(desc_nulls_first("score"), "id")
    window_functions = [
        F.row_number(),
        F.sum("amount"),
        F.max("score"),
        F.lag("id"),
        F.lead("id"),
    ]
    assert collect_row_counts(actual_df) == collect_row_counts(
        skewed.select(
            "*", *[function.over(native_window) for function in window_functions]
        ).toDF(*actual_df.columns)
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_skewed_groups_are_split_across_partitions(skewed, configure, group):
    configure({**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "32"})
    numbered_df = with_row_number(skewed, "place", ["id"], group)
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count_if(col("place") > 0).alias("rows"))
        .collect()
    )
    assert len(partition_sizes) > 24
    assert max(partition.rows for partition in partition_sizes) < 6000 / 8


@pytest.mark.parametrize("size", [0, 1, 3, 4, 22, 1003])
def test_with_ntile_matches_native_ntile(skewed, size):
    input_df = skewed.filter(col("id") < size)
    expected_df = input_df.withColumn(
        "tile", ntile(4).over(Window.orderBy(desc_nulls_first("score"), "id"))
    )
    assert collect_row_counts(
        with_ntile(input_df, "tile", 4, [*desc_sort_keys("score"), "id"])
    ) == collect_row_counts(expected_df)


def test_top_k_per_group_keeps_all_ties(skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc_nulls_first("score")))
    assert collect_row_counts(
        get_top_k_per_group(skewed, "rank", ["score"], ["key"], 2)
    ) == collect_row_counts(skewed.withColumn("rank", rank).filter("rank <= 2"))
