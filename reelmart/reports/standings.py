"""Standalone rankings and peer comparisons that do not require building a full mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from reelmart.functions.numbers import (
    PRICE,
    mean_price,
    mean_rating,
    total,
    safe_divide_unrounded,
)
from reelmart.operators.joins import join_lookup, stored_lookup
from reelmart.operators.ranking import (
    dense_rank,
    desc_sort_keys,
    with_row_number,
    percentile,
    with_ntile,
    value_counts,
)
from reelmart.plans.category_marts import mean_of_means, percent_of_total
from reelmart.plans.film_marts import (
    QUARTILES,
    get_films_with_primary_category,
    get_films_with_release_year,
    rating_order,
    with_rating_rank,
)
from reelmart.plans.staging import FilmCatalog


def places_in_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film a row number within its release year, ordered by user rating."""
    films = _read_films(spark, data_dir, "release_year", "user_rating")
    return with_row_number(films, "place", rating_order(), ["release_year"])


def places_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film a global row number, ordered by user rating and then price, both descending."""
    films = _read_films(spark, data_dir, "user_rating", "price")
    return with_row_number(
        films, "place", [*desc_sort_keys("user_rating", "price"), "film_id"]
    )


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's dense rank by user rating across the catalog."""
    films = _read_films(spark, data_dir, "user_rating")
    return with_rating_rank(films, films, "score_rank")


def score_ranks_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's dense rank by user rating within its primary genre."""
    join_keys = ["primary_category", "user_rating"]
    films = get_films_with_primary_category(FilmCatalog.at(spark, data_dir)).select(
        "film_id", *join_keys
    )
    ranks = (
        films.select(*join_keys)
        .distinct()
        .withColumn("score_rank", dense_rank(["user_rating"], ["primary_category"]))
    )
    return join_lookup(films, stored_lookup(ranks), join_keys)


def score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's user rating quartile, with the highest ratings in the first quartile."""
    return with_ntile(
        _read_films(spark, data_dir, "user_rating"),
        "quartile",
        QUARTILES,
        rating_order(),
    )


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's price percentile: the percentage of other films that cost less. Nulls rank highest."""
    films = _read_films(spark, data_dir, "price")
    percentiles = value_counts(films, "price").select(
        "price", percentile("price").alias("price_percentile")
    )
    # Safe to broadcast: the source's decimal(5,2) has fewer than 200,000 values, regardless of catalog size.
    return join_lookup(films, broadcast(percentiles), ["price"])


def certificate_price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's price and the average price for its MPAA rating."""
    films = _read_films(spark, data_dir, "rating", "price")
    avg_prices = films.groupBy("rating").agg(
        mean_price().alias("certificate_avg_price")
    )
    return join_lookup(films, stored_lookup(avg_prices), ["rating"])


def certificate_price_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's price minus the unrounded average price for its MPAA rating."""
    films = _read_films(spark, data_dir, "rating", "price")
    avg_prices = films.groupBy("rating").agg(
        safe_divide_unrounded(total("price"), count("price")).alias("mean")
    )
    deviation = (col("price") - col("mean")).cast(PRICE).alias("price_vs_certificate")
    return join_lookup(films, stored_lookup(avg_prices), ["rating"]).select(
        *films.columns, deviation
    )


def year_means_against_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release year's average user rating and the unweighted mean of all yearly averages."""
    films_by_year = _read_films(spark, data_dir, "release_year", "user_rating").groupBy(
        "release_year"
    )
    avg_ratings = films_by_year.agg(mean_rating().alias("avg_user_rating"))
    return avg_ratings.withColumn(
        "all_years_avg_rating", mean_of_means("avg_user_rating")
    )


def year_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release year's film count and percentage of the catalog."""
    counts = (
        _read_films(spark, data_dir, "release_year")
        .groupBy("release_year")
        .agg(count("*").alias("film_count"))
    )
    return counts.withColumn("catalog_share_percentage", percent_of_total("film_count"))


def _read_films(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_films_with_release_year(FilmCatalog.at(spark, data_dir)).select(
        "film_id", *columns
    )
