"""Row-level listings of films, credits and genre links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_first,
    lit,
    make_date,
)

from reelmart.functions.numbers import mean_rating, total
from reelmart.operators.joins import join_lookup, left_join_skewed_children
from reelmart.plans.film_marts import get_films_with_release_year
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.tables import get_source_table


def source_rows(spark: SparkSession, data_dir: str, table: str = "users") -> DataFrame:
    """Read one of the five source tables with its declared schema and no transformations."""
    return get_source_table(table).read(spark, data_dir)


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's MPAA rating and price, using the mart column names."""
    return FilmCatalog.at(spark, data_dir).films.selectExpr(
        "film_id", "title", "rating AS mpaa_rating", "price AS rental_price"
    )


def rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films with a non-null user rating."""
    return FilmCatalog.at(spark, data_dir).films.filter("user_rating IS NOT NULL")


def certified_films_since(
    spark: SparkSession, data_dir: str, certificate: str = "PG", year: int = 1990
) -> DataFrame:
    """Return films with the given MPAA rating released in or after `year`.

    The filter compares dates rather than years to allow Parquet predicate pushdown.
    """
    start_date = make_date(lit(year), lit(1), lit(1))
    return FilmCatalog.at(spark, data_dir).films.filter(
        (col("rating") == certificate) & (col("release_date") >= start_date)
    )


def films_titled(
    spark: SparkSession, data_dir: str, title: str = "Velmorra's Lantern"
) -> DataFrame:
    """Return films whose title matches `title` exactly."""
    return FilmCatalog.at(spark, data_dir).films.filter(col("title") == title)


def films_best_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all films sorted by user rating descending, nulls first."""
    films = FilmCatalog.at(spark, data_dir).films
    return films.select("film_id", "title", "user_rating").orderBy(
        desc_nulls_first("user_rating"), "film_id"
    )


def films_above_their_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films with a user rating above the average for their release year.

    The comparison uses the exact average; the output column is rounded.
    """
    films = get_films_with_release_year(FilmCatalog.at(spark, data_dir)).select(
        "film_id", "title", "release_year", "user_rating"
    )
    year_stats = films.groupBy("release_year").agg(
        mean_rating().alias("year_avg_rating"),
        total("user_rating").alias("score_total"),
        count("user_rating").alias("rated"),
    )
    # Safe to broadcast: there is only one row per release year.
    joined = join_lookup(films, broadcast(year_stats), ["release_year"])
    return joined.filter("user_rating * rated > score_total").drop(
        "score_total", "rated"
    )


def titled_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre links with their film titles, excluding links to missing films."""
    catalog = FilmCatalog.at(spark, data_dir)
    return catalog.genre_links.join(catalog.films, "film_id").select(
        "category_id", "category_name", "film_id", "title"
    )


def billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film title and actor name for each credit with a matching film and actor."""
    catalog = FilmCatalog.at(spark, data_dir)
    enriched_credits = catalog.credits.join(catalog.films, "film_id").join(
        catalog.actors, "actor_id"
    )
    return enriched_credits.select("film_id", "title", "actor_id", "actor_name")


def films_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film and genre link. Films without links get one row with a null genre."""
    catalog = FilmCatalog.at(spark, data_dir)
    return left_join_skewed_children(
        catalog.films.select("film_id", "title"), catalog.genre_links, "film_id"
    )


def filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per actor, credit and genre link of the credited film.

    Actors without credits and films without genres are retained. Credits for missing films have null film columns.
    """
    catalog = FilmCatalog.at(spark, data_dir)
    links = catalog.genre_links.select("film_id", "category_name")
    films = left_join_skewed_children(
        catalog.films.select("film_id", "title"), links, "film_id"
    )
    credits = catalog.credits.withColumnRenamed("film_id", "credited")
    film_credits = join_lookup(
        credits, films.withColumn("credited", col("film_id")), ["credited"], "left"
    ).drop("credited")
    return left_join_skewed_children(
        catalog.actors.select("actor_id", "actor_name"), film_credits, "actor_id"
    )


def films_flagged_by_genre(
    spark: SparkSession, data_dir: str, category: str = "DRAMA"
) -> DataFrame:
    """Return all films, with `category_name` set for those in the given genre and null otherwise."""
    catalog = FilmCatalog.at(spark, data_dir)
    genre_matches = catalog.film_genres.filter(col("category_name") == category)
    return catalog.films.join(genre_matches, "film_id", "left").select(
        "film_id", "title", "category_name"
    )
