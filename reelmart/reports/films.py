"""Dashboard reports on film ratings, prices and actor careers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lag,
    lit,
    sequence,
    when,
    year,
)

from reelmart.functions.numbers import MEAN_RATING, PRICE, safe_divide, total
from reelmart.functions.ratings import TIER_THRESHOLDS, rating_tier
from reelmart.functions.times import decade
from reelmart.operators.joins import join_lookup
from reelmart.operators.ranking import (
    TIE_COUNT_COLUMN,
    desc_window,
    compute_exact_quantiles,
    tile_end_sql,
    value_counts,
)
from reelmart.operators.windows import cumulative_frame
from reelmart.plans.film_marts import QUARTILES, get_films_with_primary_category
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.scratch import materialize


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of film metrics by primary genre, MPAA rating and decade, including all subtotals.

    `grouping_level` is a bitmask of rolled-up dimensions: 4 for genre, 2 for MPAA rating and 1 for decade.
    Films are pre-aggregated at the finest grain, so only those few rows are expanded to the eight grouping sets.
    """
    dimensions = ["primary_category", "mpaa_rating", "decade"]
    pre_aggregated_df = (
        get_films_with_primary_category(FilmCatalog.at(spark, data_dir))
        .withColumns({"mpaa_rating": col("rating"), "decade": decade("release_date")})
        .groupBy(*dimensions)
        .agg(
            count("*").alias("films"),
            count_if(col("user_rating") >= TIER_THRESHOLDS["Excellent"]).alias(
                "excellent"
            ),
            total("price").alias("price_total"),
            count("price").alias("priced"),
            total("user_rating").alias("rating_total"),
            count("user_rating").alias("rated"),
        )
    )
    measures = {
        "film_count": F.sum("films"),
        "excellent_films": F.sum("excellent"),
        "avg_price": safe_divide(F.sum("price_total"), F.sum("priced"), PRICE),
        "avg_user_rating": safe_divide(
            F.sum("rating_total"), F.sum("rated"), MEAN_RATING
        ),
    }
    cube_df = pre_aggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        *[expr.alias(name) for name, expr in measures.items()],
    )
    return cube_df.select("grouping_level", *dimensions, *measures)


def rating_quartile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize films by rating quartile and fixed rating tier.

    Avoids a global sort of films by intersecting each rating's range of row positions with each quartile's range.
    """
    rating_counts_df = value_counts(
        FilmCatalog.at(spark, data_dir).films, "user_rating"
    ).withColumns(
        {
            "last_place": F.sum(TIE_COUNT_COLUMN).over(
                cumulative_frame(desc_window(["user_rating"]))
            ),
            "all_films": F.sum(TIE_COUNT_COLUMN).over(Window.partitionBy()),
        }
    )
    start_sql, end_sql = (
        tile_end_sql(quartile, "all_films", QUARTILES)
        for quartile in ("rating_quartile - 1", "rating_quartile")
    )
    overlap_count = F.expr(
        f"least(last_place, {end_sql}) - greatest(last_place - {TIE_COUNT_COLUMN}, {start_sql})"
    )
    rated_count = F.expr("sum(nvl2(user_rating, films, 0))")
    return (
        rating_counts_df.withColumn(
            "rating_quartile", explode(sequence(lit(1), lit(QUARTILES)))
        )
        .withColumn("films", overlap_count)
        .filter("films > 0")
        .groupBy("rating_quartile", rating_tier().alias("rating_tier"))
        .agg(
            F.sum("films").alias("film_count"),
            (F.sum("films") - rated_count).alias("unrated_films"),
            F.max("user_rating").alias("best_rating"),
            F.min("user_rating").alias("worst_rating"),
            safe_divide(
                F.expr("sum(user_rating * films)"), rated_count, MEAN_RATING
            ).alias("avg_user_rating"),
        )
    )


def price_outliers(
    spark: SparkSession, data_dir: str, spreads: float = 1.5
) -> DataFrame:
    """Return films priced more than `spreads` interquartile ranges below Q1 or above Q3 for their MPAA rating."""
    prices_df = FilmCatalog.at(spark, data_dir).films.selectExpr(
        "film_id", "rating AS mpaa_rating", "price"
    )
    quartiles_df = materialize(
        compute_exact_quantiles(prices_df, "price", ["mpaa_rating"], q1=25, q3=75)
    )
    margin = F.expr("q3 - q1") * lit(spreads).cast("decimal(12,6)")
    side = when(col("price") < col("q1") - margin, "low").when(
        col("price") > col("q3") + margin, "high"
    )
    return (
        join_lookup(prices_df, quartiles_df, ["mpaa_rating"])
        .withColumn("side", side)
        .filter("side IS NOT NULL")
    )


def actor_career_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly and cumulative metrics per actor. Credits are pre-aggregated by year to bound window size."""
    catalog = FilmCatalog.at(spark, data_dir)
    yearly_df = (
        catalog.credits.join(
            catalog.films.filter("release_date IS NOT NULL"), "film_id"
        )
        .groupBy("actor_id", year("release_date").alias("release_year"))
        .agg(
            count("*").alias("year_films"),
            total("user_rating").alias("rating_total"),
            count("user_rating").alias("rated"),
        )
    )
    actor_window = Window.partitionBy("actor_id").orderBy("release_year")
    cumulative_window = cumulative_frame(actor_window)
    avg_rating_to_date = safe_divide(
        F.sum("rating_total").over(cumulative_window),
        F.sum("rated").over(cumulative_window),
        MEAN_RATING,
    )
    return yearly_df.join(catalog.actors.select("actor_id"), "actor_id").select(
        "actor_id",
        "release_year",
        "year_films",
        F.sum("year_films").over(cumulative_window).alias("films_to_date"),
        avg_rating_to_date.alias("avg_rating_to_date"),
        (col("release_year") - lag("release_year").over(actor_window)).alias(
            "years_since_previous"
        ),
    )
