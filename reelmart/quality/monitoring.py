"""Load monitoring: feed freshness, volume anomalies, snapshot drift and reconciliation."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    isnull,
    lag,
    sort_array,
    when,
)

from reelmart.functions.columns import fill_null
from reelmart.functions.numbers import percentage
from reelmart.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    SECOND_MICROS,
    micros_between,
    seconds_between,
    utc_day,
    utc_day_end,
)
from reelmart.operators.grouping import (
    fill_missing_days,
    prepend_literal_columns,
    union_by_name,
)
from reelmart.operators.profile import profile_columns
from reelmart.operators.snapshots import diff_consecutive_snapshots
from reelmart.operators.windows import cumulative_frame
from reelmart.plans.models import create_warehouse_with_models
from reelmart.plans.star_schema import MARTS
from reelmart.sources.dumps import parse_column_definitions
from reelmart.sources.tables import (
    CREDIT_CHANGES,
    DUMP_LINES,
    FILM_CHANGES,
    FILM_SNAPSHOTS,
    SOURCE_TABLES,
)
from reelmart.sources.warehouse import Warehouse

FEEDS = (FILM_CHANGES, CREDIT_CHANGES)
BASELINE_DAYS = 7

# Maps each null count metric in the drift report to its source column.
NULL_COUNT_COLUMNS = {
    "null_dates": "release_date",
    "null_prices": "price",
    "null_certificates": "rating",
    "null_scores": "user_rating",
}

# Pairs of totals that should match. Each side is (table, SQL expression to sum).
RECONCILIATIONS = {
    "films": (("films", "1"), ("fct_film_ratings", "1")),
    "actors": (("actors", "1"), ("dim_actors", "1")),
    "credits": (("film_actors", "1"), ("dim_films", "total_cast_members")),
    "credits_by_actor": (
        ("fct_films", "total_actors"),
        ("fct_actors_summary", "total_films"),
    ),
    "genre_links": (("film_category", "1"), ("dim_films", "total_genres")),
    "genre_films": (
        ("dim_categories", "catalog_film_count"),
        ("fct_category_summary", "total_films"),
    ),
}


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    late_seconds: int = HOUR_SECONDS,
    stale_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Report captured and late change counts per feed and UTC day, with the latest change's age at end of day."""
    is_late = micros_between("changed_at", "captured_at") > late_seconds * SECOND_MICROS
    daily_df = (
        _read_distinct_changes(spark, data_dir, "changed_at", "captured_at")
        .groupBy("feed", utc_day("captured_at").alias("capture_date"))
        .agg(
            count("*").alias("captured_changes"),
            count_if(is_late).alias("late_changes"),
            F.max("changed_at").alias("newest_change"),
        )
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("feed").orderBy("capture_date")
    )
    return (
        fill_missing_days(daily_df, "feed", "capture_date")
        .fillna(0, ["captured_changes", "late_changes"])
        .withColumn("newest_change", F.max("newest_change").over(cumulative_window))
        .withColumn(
            "age_seconds", seconds_between("newest_change", utc_day_end("capture_date"))
        )
        .withColumn("stale", col("age_seconds") >= stale_seconds)
    )


def change_volume_anomalies(
    spark: SparkSession, data_dir: str, factor: int = 2
) -> DataFrame:
    """Flag daily feed volumes above `factor` times or below 1/`factor` of the previous seven days' median."""
    daily_df = (
        _read_distinct_changes(spark, data_dir, "changed_at")
        .groupBy("feed", utc_day("changed_at").alias("change_date"))
        .agg(count("*").alias("change_count"))
    )
    change_count = col("change_count")
    baseline = col("baseline")
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("change_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    prior_counts = sort_array(collect_list(change_count).over(baseline_window))
    status = (
        when(baseline.isNull(), "unknown")
        .when(change_count > baseline * factor, "spike")
        .when(change_count * factor < baseline, "drop")
        .otherwise("normal")
    )
    return (
        fill_missing_days(daily_df, "feed", "change_date")
        .fillna(0, ["change_count"])
        .withColumn(
            "baseline",
            when(
                F.size(prior_counts) == BASELINE_DAYS,
                get(prior_counts, BASELINE_DAYS // 2),
            ),
        )
        .withColumn("status", status)
    )


def snapshot_drift(
    spark: SparkSession, data_dir: str, size_percent: int = 10, null_points: int = 5
) -> DataFrame:
    """Report film and null counts per nightly snapshot, flagging duplicates and drift in size or null rate."""
    null_flags = [
        isnull(column).alias(name) for name, column in NULL_COUNT_COLUMNS.items()
    ]
    film_counts_df = (
        FILM_SNAPSHOTS.read(spark, data_dir)
        .groupBy("snapshot_date", "film_id", *null_flags)
        .count()
    )
    snapshot_stats_df = film_counts_df.groupBy("snapshot_date").agg(
        count("*").alias("film_count"),
        F.sum(col("count") - 1).alias("extra_rows"),
        *[count_if(name).alias(name) for name in NULL_COUNT_COLUMNS],
    )

    def get_previous(name: str) -> Column:
        return lag(name).over(Window.orderBy("snapshot_date"))

    # Compare ratios by cross-multiplying. Use decimals because the products can overflow a bigint.
    size = col("film_count").cast("decimal(16,0)")
    prev_size = get_previous("film_count").cast("decimal(16,0)")
    alert_conditions = [
        col("extra_rows") > 0,
        F.abs(size - prev_size) * 100 > prev_size * size_percent,
    ] + [
        F.abs(col(name) * prev_size - get_previous(name) * size) * 100
        > size * prev_size * null_points
        for name in NULL_COUNT_COLUMNS
    ]
    return snapshot_stats_df.withColumns(
        {
            "size_change_percentage": percentage(
                size - prev_size, get_previous("film_count"), "decimal(20,2)"
            ),
            "alert": fill_null(reduce(or_, alert_conditions), False),
        }
    )


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source columns that were added, dropped or redefined between consecutive archived dumps."""
    lines_df = DUMP_LINES.read(spark, data_dir)
    diff_df = diff_consecutive_snapshots(
        parse_column_definitions(lines_df),
        "dump_date",
        ["table_name", "column_name"],
        dates=lines_df.select("dump_date"),
    )
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "dropped")
        .otherwise("redefined")
    )
    return diff_df.select(
        "dump_date",
        "table_name",
        "column_name",
        change_type.alias("change_type"),
        col("before.definition").alias("old_definition"),
        col("after.definition").alias("new_definition"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the five source tables."""
    profile_dfs = [
        prepend_literal_columns(
            profile_columns(table.read(spark, data_dir)), table_name=table.name
        )
        for table in SOURCE_TABLES
    ]
    return union_by_name(profile_dfs).drop("column_position")


def mart_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the marts from the tables in `data_dir` and reconcile their totals."""
    return reconcile(
        create_warehouse_with_models(spark, data_dir, warehouse_dir, MARTS)
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Reconcile mart totals against the raw tables and each other. Orphaned rows show up as differences."""
    totals_df = union_by_name(
        warehouse.read(table).selectExpr(
            f"'{check_name}' AS check_name",
            f"coalesce(sum({measure_sql}), 0) AS {side}",
        )
        for check_name, measures in RECONCILIATIONS.items()
        for side, (table, measure_sql) in zip(
            ("left_total", "right_total"), measures, strict=True
        )
    )
    comparison_df = totals_df.groupBy("check_name").agg(
        *[F.sum(side).alias(side) for side in ("left_total", "right_total")]
    )
    return comparison_df.withColumn("difference", expr("left_total - right_total"))


def _read_distinct_changes(
    spark: SparkSession, data_dir: str, *timestamp_columns: str
) -> DataFrame:
    return union_by_name(
        prepend_literal_columns(
            feed.read(spark, data_dir)
            .select("change_id", *timestamp_columns)
            .distinct(),
            feed=feed.name,
        )
        for feed in FEEDS
    )
