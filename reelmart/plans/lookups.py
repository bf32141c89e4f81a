"""Common queries on the star schema, plus user-defined tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc_nulls_first

from reelmart.functions.columns import fill_null
from reelmart.functions.numbers import mean_price, mean_rating
from reelmart.functions.ratings import rating_tier
from reelmart.functions.text import join_values
from reelmart.operators.joins import join_lookup
from reelmart.plans.film_marts import (
    EMPTY_LIST_PLACEHOLDER,
    cast_names,
    get_films_with_primary_category,
    compute_category_benchmarks,
)
from reelmart.plans.models import create_warehouse_with_models
from reelmart.plans.staging import FilmCatalog
from reelmart.plans.star_schema import MARTS
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Layout, Warehouse

GENRE_RANKING_COLUMNS = [
    "film_id",
    "title",
    "primary_category",
    "release_year",
    "user_rating",
    "category_rating_rank",
    "rating_vs_category_benchmark",
]


def film_lookup(
    spark: SparkSession, data_dir: str, title: str = "Velmorra's Lantern"
) -> DataFrame:
    """Return the details, rating tier and cast of every film whose title matches exactly.

    The matching films and their credits are materialized so that Spark has accurate size statistics and
    can scan credits and actors without shuffling them.
    """
    catalog = FilmCatalog.at(spark, data_dir)
    matches = materialize(catalog.films.filter(col("title") == title))
    casts = cast_names(
        materialize(catalog.limited_to(matches.select("film_id")).credits),
        catalog.actors,
    )
    return matches.join(casts, "film_id", "left").select(
        *matches.columns,
        rating_tier().alias("rating_category"),
        fill_null(join_values("cast_names"), EMPTY_LIST_PLACEHOLDER).alias("actors"),
    )


def category_films_since(
    spark: SparkSession, data_dir: str, category: str = "DRAMA", year: int = 1990
) -> DataFrame:
    """Return the films in a primary genre released in or after `year`, by descending user rating.

    Rank and difference from the average are computed over the whole genre, including older films.
    """
    genre_films = get_films_with_primary_category(
        FilmCatalog.at(spark, data_dir)
    ).filter(col("primary_category") == category)
    # Safe to broadcast: a genre has one row per user rating, and a decimal(3,1) has fewer than 2,000 values.
    benchmarks = broadcast(compute_category_benchmarks(genre_films))
    return filter_category_films_since(
        join_lookup(genre_films, benchmarks, ["primary_category", "user_rating"]),
        category,
        year,
    )


def filter_category_films_since(
    ratings: DataFrame, category: str, year: int
) -> DataFrame:
    """Run the `category_films_since` query on already ranked films, such as the `fct_film_ratings` table."""
    matches = ratings.filter(
        (col("primary_category") == category) & (col("release_year") >= year)
    )
    return matches.select(*GENRE_RANKING_COLUMNS).orderBy(
        desc_nulls_first("user_rating"), "film_id"
    )


def lookup_stored_film(warehouse: Warehouse, title: str) -> DataFrame:
    """Run the `film_lookup` query on the materialized film dimension."""
    matches = warehouse.read("dim_films").filter(col("title") == title)
    return matches.selectExpr(
        "film_id",
        "title",
        "release_date",
        "rental_price AS price",
        "mpaa_rating AS rating",
        "user_rating",
        "rating_tier AS rating_category",
        "cast_roster AS actors",
    )


def genre_year_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize all marts, then aggregate `dim_films` and `fct_film_ratings` by genre and year.

    Both tables are bucketed by film id, so the join needs no shuffle.
    """
    warehouse = create_warehouse_with_models(spark, data_dir, warehouse_dir, MARTS)
    ranks = warehouse.read("fct_film_ratings").select("film_id", "category_rating_rank")
    return (
        warehouse.read("dim_films")
        .join(ranks, "film_id")
        .groupBy("primary_category", "release_year")
        .agg(
            count("*").alias("film_count"),
            F.sum("total_cast_members").alias("cast_total"),
            F.min("category_rating_rank").alias("best_category_rank"),
        )
    )


def incomplete_films(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a view of films with missing values for editors to fix. Completed films drop out automatically."""
    warehouse = create_warehouse_with_models(
        spark, data_dir, warehouse_dir, ["stg_films"]
    )
    has_missing_values = (
        "release_date IS NULL OR price IS NULL OR rating IS NULL OR user_rating IS NULL"
    )
    warehouse.publish_views(
        {"incomplete_films": f"SELECT * FROM {{stg_films}} WHERE {has_missing_values}"}
    )
    return warehouse.read("incomplete_films")


def release_year_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a warehouse table of film count, average price and average rating per release year."""
    warehouse = create_warehouse_with_models(
        spark, data_dir, warehouse_dir, ["stg_films"]
    )
    yearly_metrics = (
        warehouse.read("stg_films")
        .groupBy(F.year("release_date").alias("release_year"))
        .agg(
            count("*").alias("total_films"),
            mean_price().alias("avg_price"),
            mean_rating().alias("avg_user_rating"),
        )
    )
    warehouse.publish_table(
        "release_year_summary", yearly_metrics, Layout("release_year")
    )
    return warehouse.read("release_year_summary")
