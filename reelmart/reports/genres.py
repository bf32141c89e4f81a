"""Reports by genre. Each film is counted once per genre, even if it has duplicate genre links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from reelmart.functions.columns import fill_null
from reelmart.functions.numbers import mean_price, mean_rating
from reelmart.operators.joins import join_lookup
from reelmart.operators.ranking import dense_rank, get_top_k_per_group
from reelmart.plans.category_marts import percent_of_total
from reelmart.plans.film_marts import films_by_genre
from reelmart.plans.staging import FilmCatalog


def top_films_per_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` films by user rating for each genre and release year, including ties."""
    rated_films_df = (
        films_by_genre(FilmCatalog.at(spark, data_dir))
        .filter("user_rating IS NOT NULL AND release_date IS NOT NULL")
        .select("category_name", "release_year", "film_id", "title", "user_rating")
    )
    return get_top_k_per_group(
        rated_films_df,
        "film_rank",
        ["user_rating"],
        ["category_name", "release_year"],
        k,
    )


def top_actors_per_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` actors per genre, ranked by film count and then average rating, including ties."""
    catalog = FilmCatalog.at(spark, data_dir)
    stats_df = (
        join_lookup(
            catalog.credits_of_known_actors, films_by_genre(catalog), ["film_id"]
        )
        .groupBy("category_name", "actor_id")
        .agg(count("*").alias("total_films"), mean_rating().alias("avg_user_rating"))
    )
    top_k_df = get_top_k_per_group(
        stats_df, "actor_rank", ["total_films", "avg_user_rating"], ["category_name"], k
    )
    return join_lookup(top_k_df, catalog.actors, ["actor_id"]).select(
        "category_name",
        "actor_id",
        "actor_name",
        "total_films",
        "avg_user_rating",
        "actor_rank",
    )


def category_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's yearly film count, share, average price and rating, and year-over-year count change."""
    yearly_df = (
        films_by_genre(FilmCatalog.at(spark, data_dir))
        .filter("release_date IS NOT NULL")
        .groupBy("category_name", "release_year")
        .agg(
            count("*").alias("film_count"),
            mean_price().alias("avg_price"),
            mean_rating().alias("avg_user_rating"),
        )
    )
    prev_year_window = (
        Window.partitionBy("category_name").orderBy("release_year").rangeBetween(-1, -1)
    )
    return yearly_df.withColumns(
        {
            "year_share_percentage": percent_of_total("film_count", "release_year"),
            "year_rank": dense_rank(["film_count"], ["release_year"]),
            "count_change": col("film_count")
            - fill_null(F.sum("film_count").over(prev_year_window), 0),
        }
    )


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of genres that appear on the same film.

    Films are pre-aggregated by genre combination, so pairs are generated once per combination
    rather than once per film. The size of a combination is bounded by the number of genres.
    """
    combinations_df = (
        films_by_genre(FilmCatalog.at(spark, data_dir))
        .groupBy("film_id")
        .agg(sort_array(collect_list("category_name")).alias("genres"))
        .groupBy("genres")
        .agg(count("*").alias("films"))
    )
    # Self-pairs give per-genre film counts. The overall total counts each film once, under its first genre.
    cooccurrence_df = (
        combinations_df.selectExpr(
            "films", "genres", "posexplode(genres) AS (place, category_a)"
        )
        .withColumn(
            "category_b", expr("explode(slice(genres, place + 1, size(genres)))")
        )
        .groupBy("category_a", "category_b")
        .agg(
            F.sum("films").alias("shared_films"),
            expr(
                "sum(films) FILTER (WHERE place = 0 AND category_a = category_b)"
            ).alias("first_films"),
        )
    )
    genre_film_count = F.max(expr("if(category_a = category_b, shared_films, NULL)"))
    pairs_with_totals_df = cooccurrence_df.withColumns(
        {
            "all_films": F.sum("first_films").over(Window.partitionBy()),
            "films_a": genre_film_count.over(Window.partitionBy("category_a")),
            "films_b": genre_film_count.over(Window.partitionBy("category_b")),
        }
    )
    return pairs_with_totals_df.filter("category_a < category_b").selectExpr(
        "category_a",
        "category_b",
        "shared_films",
        "films_a",
        "films_b",
        "double(shared_films) * all_films / (double(films_a) * films_b) AS lift",
    )
