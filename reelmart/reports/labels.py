"""Derived columns for labels, exports and shop pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from reelmart.functions.numbers import PRICE, safe_divide
from reelmart.functions.ratings import rating_tier
from reelmart.functions.text import upper
from reelmart.functions.times import decade, year_span
from reelmart.operators.constraints import cast_to_field_type
from reelmart.plans.actor_marts import actor_figures
from reelmart.plans.film_marts import (
    EMPTY_LIST_PLACEHOLDER,
    get_films_with_primary_category,
    get_films_with_release_year,
)
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.tables import FILM_CATEGORY, FILM_FIELDS, FILM_INTAKE, USERS


def typed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming films to the target schema. Values that cannot be cast become null."""
    return FILM_INTAKE.read(spark, data_dir).select(
        "intake_id",
        *[cast_to_field_type(field).alias(field.name) for field in FILM_FIELDS],
    )


def email_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's email into mailbox and domain. The domain is empty if the address has no `@`."""
    return USERS.read(spark, data_dir).selectExpr(
        "id",
        "split_part(email, '@', 1) AS mailbox",
        "split_part(email, '@', 2) AS domain",
    )


def genre_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre link's raw name alongside the uppercase name used in the marts."""
    film_category_df = FILM_CATEGORY.read(spark, data_dir)
    return film_category_df.select(
        "category_id",
        col("category_name").alias("spelling"),
        upper("category_name").alias("category_name"),
    )


def release_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's release year and decade."""
    films_df = get_films_with_release_year(FilmCatalog.at(spark, data_dir))
    return films_df.select(
        "film_id", "release_year", decade("release_date").alias("decade")
    )


def career_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar years between each actor's first and latest film, or 0 if none has a release date."""
    career_span = year_span("first_film_date", "latest_film_date")
    return actor_figures(FilmCatalog.at(spark, data_dir)).select(
        "actor_id", career_span.alias("career_span_years")
    )


def sale_prices(spark: SparkSession, data_dir: str, percent_off: int = 15) -> DataFrame:
    """Return each film's discounted price, rounded half away from zero, and the amount saved."""
    films_df = FilmCatalog.at(spark, data_dir).films.select("film_id", "price")
    discounted_df = films_df.withColumn(
        "sale_price", safe_divide(col("price") * (100 - percent_off), lit(100), PRICE)
    )
    return discounted_df.withColumn("saving", expr("price - sale_price").cast(PRICE))


def shelf_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's title, primary genre and MPAA rating, with placeholders for missing values."""
    films_df = get_films_with_primary_category(FilmCatalog.at(spark, data_dir))
    return films_df.select("film_id", "title", "primary_category", "rating").fillna(
        {"rating": EMPTY_LIST_PLACEHOLDER}
    )


def value_for_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's ratio of user rating to price, or null if the price is zero."""
    films_df = FilmCatalog.at(spark, data_dir).films
    return films_df.select(
        "film_id",
        "user_rating",
        "price",
        safe_divide("user_rating", "price", PRICE).alias("score_per_price"),
    )


def film_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's rating tier."""
    return FilmCatalog.at(spark, data_dir).films.select(
        "film_id", "user_rating", rating_tier().alias("rating_tier")
    )
