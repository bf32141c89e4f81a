"""Standalone aggregations by film, actor or genre that do not require building a full mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from reelmart.functions.numbers import mean_price, mean_rating
from reelmart.functions.ratings import TIER_THRESHOLDS
from reelmart.functions.text import join_values, collect_sorted
from reelmart.plans.actor_marts import genre_specialties
from reelmart.plans.film_marts import cast_names
from reelmart.plans.staging import FilmCatalog


def links_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links per genre, including duplicate and orphaned links."""
    return (
        FilmCatalog.at(spark, data_dir)
        .genre_links.groupBy("category_name")
        .agg(count("*").alias("links"))
    )


def genres_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct genres per film, returning 0 for films with none."""
    catalog = FilmCatalog.at(spark, data_dir)
    counts = catalog.genre_links.groupBy("film_id").agg(
        count_distinct("category_name").alias("genres")
    )
    return (
        catalog.films.select("film_id")
        .join(counts, "film_id", "left")
        .fillna({"genres": 0})
    )


def certificate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum release date and price per MPAA rating."""
    return (
        FilmCatalog.at(spark, data_dir)
        .films.groupBy("rating")
        .agg(
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("latest_release"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )


def certificate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price and user rating per MPAA rating."""
    films = FilmCatalog.at(spark, data_dir).films
    return films.groupBy("rating").agg(
        mean_price().alias("avg_price"), mean_rating().alias("avg_user_rating")
    )


def latest_excellent_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release date of an "Excellent" film per MPAA rating, or null if there is none."""
    excellent_date = when(
        col("user_rating") >= TIER_THRESHOLDS["Excellent"], col("release_date")
    )
    return (
        FilmCatalog.at(spark, data_dir)
        .films.groupBy("rating")
        .agg(F.max(excellent_date).alias("latest_excellent"))
    )


def cast_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted actor names for each credited film ID. Actors who share a name are each listed."""
    catalog = FilmCatalog.at(spark, data_dir)
    return cast_names(catalog.credits, catalog.actors).select(
        "film_id", join_values("cast_names").alias("cast_roster")
    )


def genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's distinct genres in sorted order, or null if it has none."""
    catalog = FilmCatalog.at(spark, data_dir)
    genres_by_film = catalog.film_genres.groupBy("film_id").agg(
        join_values(collect_sorted("category_name")).alias("categories")
    )
    return catalog.films.select("film_id").join(genres_by_film, "film_id", "left")


def primary_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alphabetically first genre for each film ID in the genre links."""
    links = FilmCatalog.at(spark, data_dir).genre_links.filter("film_id IS NOT NULL")
    return links.groupBy("film_id").agg(
        F.min("category_name").alias("primary_category")
    )


def actor_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent film genre for each credited actor ID."""
    return genre_specialties(FilmCatalog.at(spark, data_dir))
