"""Marts with one row per genre. Genre cardinality is low, so ranking uses native windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from reelmart.functions.numbers import (
    MEAN_RATING,
    PRICE,
    to_hundredths,
    percentage,
    safe_divide,
)
from reelmart.operators.ranking import dense_rank
from reelmart.plans.staging import FilmCatalog

AGGREGATE_KEY = ["category_name", "user_rating"]
MEASURE_COLUMNS = ["films", "links", "priced_links", "price_cents"]


def dim_categories(catalog: FilmCatalog) -> DataFrame:
    """Build the genre dimension, counting all linked film ids whether or not the films exist."""
    counts = catalog.film_genres.groupBy("category_name").agg(
        count("film_id").alias("catalog_film_count")
    )
    return counts.withColumns(
        {
            "popularity_rank": dense_rank(["catalog_film_count"]),
            "catalog_share_percentage": percent_of_total("catalog_film_count"),
        }
    )


def fct_category_summary(catalog: FilmCatalog) -> DataFrame:
    """Summarize film count, prices, ratings and rank per genre, ignoring links to unknown films."""
    return build_category_summary(score_tallies(catalog.genre_links, catalog.films))


def score_tallies(
    genre_links: DataFrame, films: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Compute the additive aggregates per genre and user rating from which the genre summary is derived.

    A `weight` of -1 retracts a film's earlier contribution, including to the best and worst rating.
    """
    link_counts = genre_links.groupBy("film_id", "category_name").agg(
        count("*").alias("links")
    )
    weighted_links = col("links") * weight
    return (
        link_counts.join(films, "film_id")
        .groupBy(*AGGREGATE_KEY)
        .agg(
            F.sum(lit(weight)).alias("films"),
            F.sum(weighted_links).alias("links"),
            F.sum(when(isnotnull("price"), weighted_links)).alias("priced_links"),
            F.sum(to_hundredths("price") * weighted_links).alias("price_cents"),
        )
    )


def build_category_summary(aggregates: DataFrame) -> DataFrame:
    """Build the genre summary. Averages are computed over links, so duplicate links count each time."""
    rated_links = F.sum(when(isnotnull("user_rating"), col("links")))
    genre_metrics = aggregates.groupBy("category_name").agg(
        F.sum("films").alias("total_films"),
        safe_divide(F.sum("price_cents"), F.sum("priced_links") * 100, PRICE).alias(
            "avg_price"
        ),
        safe_divide(
            F.sum(col("user_rating") * col("links")), rated_links, MEAN_RATING
        ).alias("avg_user_rating"),
        F.max("user_rating").alias("best_rating"),
        F.min("user_rating").alias("worst_rating"),
    )
    return genre_metrics.withColumns(
        {
            "category_popularity_rank": dense_rank(["total_films", "avg_user_rating"]),
            "catalog_share_percentage": percent_of_total("total_films"),
            "catalog_overall_avg_rating": mean_of_means("avg_user_rating"),
        }
    )


def percent_of_total(count_column: str, *partition_by: str) -> Column:
    """Return each row's count as a percentage of its partition's total. Intended for aggregated tables."""
    return percentage(
        count_column, F.sum(count_column).over(Window.partitionBy(*partition_by))
    )


def mean_of_means(mean_column: str) -> Column:
    """Return the unweighted mean of a column of already rounded means. Intended for aggregated tables."""
    global_window = Window.partitionBy()
    return safe_divide(
        F.sum(mean_column).over(global_window),
        count(mean_column).over(global_window),
        MEAN_RATING,
    )
