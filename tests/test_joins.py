from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from reelmart.operators.joins import SaltedTable, join_lookup, left_join_skewed_children
from tests.comparison import collect_row_counts
from tests.execution import LARGE_DATA_SETTINGS, final_plan


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS key", "xxhash64(id) AS value"
    )


def test_join_lookup_matches_null_keys(spark):
    df = spark.sql("VALUES (1), (NULL), (2) AS rows(key)")
    lookup_df = spark.sql("VALUES (1, 'one'), (NULL, 'none') AS lookup(key, name)")
    assert set(collect_row_counts(join_lookup(df, lookup_df, ["key"], "left"))) == {
        (1, "one"),
        (None, "none"),
        (2, None),
    }


def test_join_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, configure):
    configure(LARGE_DATA_SETTINGS)
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.max(col("value") % col("count")))
    )


def test_left_join_skewed_children_matches_left_join_and_uses_skew_join(
    spark, skewed, configure
):
    configure(LARGE_DATA_SETTINGS)
    parents_df = spark.range(-5, 4000).selectExpr("id AS key")
    assert collect_row_counts(
        left_join_skewed_children(parents_df, skewed, "key")
    ) == collect_row_counts(parents_df.join(skewed, "key", "left"))
    assert "skew=true" in final_plan(
        left_join_skewed_children(parents_df, skewed, "key")
    )


def test_salted_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    spark, skewed, configure
):
    configure(LARGE_DATA_SETTINGS)
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS weight")
    salted_table = SaltedTable(skewed, "key")
    joined_df = salted_table.join(lookup_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed.join(lookup_df, "key")
    )
    assert (
        max(
            partition["count"]
            for partition in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 90_000 / 4
    )
    salted_table.release()
