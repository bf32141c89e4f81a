"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from reelmart.functions.columns import fill_null
from reelmart.functions.times import decade
from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.joins import join_lookup
from reelmart.plans.film_marts import films_by_genre
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.tables import CREDIT_CHANGES, FILM_ACTORS, FILM_CHANGES

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

HOT_KEY_COLUMNS = {
    FILM_ACTORS: ["actor_id", "film_id"],
    FILM_CHANGES: ["film_id"],
    CREDIT_CHANGES: ["actor_id"],
}


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct actor count for each genre, per decade and overall (period 'all')."""
    catalog = FilmCatalog.at(spark, data_dir)
    decade_sketches_df = (
        join_lookup(
            catalog.credits_of_known_actors, films_by_genre(catalog), ["film_id"]
        )
        .groupBy("category_name", decade("release_date").alias("decade"))
        .agg(
            count("*").alias("credits"),
            hll_sketch_agg("actor_id", SKETCH_BITS).alias("actors"),
        )
    )
    periods = array(fill_null(col("decade").cast("string"), "undated"), lit("all"))
    return (
        decade_sketches_df.withColumn("period", explode(periods))
        .groupBy("category_name", "period")
        .agg(
            F.sum("credits").alias("credit_count"),
            hll_sketch_estimate(hll_union_agg("actors")).alias("approx_actors"),
        )
    )


def approx_price_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate rental price percentiles per genre, by default the quartiles and the 95th percentile."""
    probabilities = [percent / 100 for percent in percents]
    percentiles_df = (
        films_by_genre(FilmCatalog.at(spark, data_dir))
        .filter("price IS NOT NULL")
        .groupBy("category_name")
        .agg(
            count("*").alias("priced_films"),
            percentile_approx("price", probabilities, PERCENTILE_ACCURACY).alias(
                "prices"
            ),
        )
    )
    exploded_prices = explode(map_from_arrays(lit(list(percents)), "prices")).alias(
        "pct", "approx_price"
    )
    return percentiles_df.select("*", exploded_prices).select(
        "category_name", "pct", "priced_films", "approx_price"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find keys that account for at least `share` of a table's rows, in one scan per table without shuffling by key.

    The sketch error is below 10% of `share`. The reporting threshold is lowered to 75% of `share`
    to avoid false negatives.
    """
    min_share = 0.75 * share
    top_k = int(2 / share)

    def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        sketch_exprs = [
            f"'{name}', approx_top_k({name}, {top_k}, {10 * top_k})" for name in columns
        ]
        return (
            df.selectExpr(
                "count(*) AS table_rows", f"map({', '.join(sketch_exprs)}) AS frequent"
            )
            .selectExpr("table_rows", "explode(frequent) AS (column_name, ids)")
            .selectExpr(
                "column_name", "inline(ids) AS (hot_id, approx_rows)", "table_rows"
            )
            .filter(col("approx_rows") >= min_share * col("table_rows"))
        )

    return union_by_name(
        prepend_literal_columns(
            find_hot_keys(table.read(spark, data_dir), columns), table_name=table.name
        )
        for table, columns in HOT_KEY_COLUMNS.items()
    )
