"""Marts with one row per film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    isnull,
    row_number,
    year,
)

from reelmart.functions.columns import ColumnOrName, fill_null
from reelmart.functions.numbers import (
    MEAN_RATING,
    PRICE,
    safe_divide,
    total,
    safe_divide_unrounded,
)
from reelmart.functions.ratings import rating_tier
from reelmart.functions.text import join_distinct_values, join_values, collect_sorted
from reelmart.operators.grouping import repartition_by_key
from reelmart.operators.joins import (
    Bucketed,
    join_lookup,
    preserve_bucketing,
    stored_lookup,
)
from reelmart.operators.ranking import (
    dense_rank,
    desc_sort_keys,
    with_row_number,
    tile_for_position,
)
from reelmart.operators.windows import SlicedWindow
from reelmart.plans.staging import FilmCatalog
from reelmart.session import run_in_parallel

# Dimension placeholders for films with no genre or cast.
DEFAULT_CATEGORY = "UNSPECIFIED"
EMPTY_LIST_PLACEHOLDER = "N/A"

QUARTILES = 4
PEER_GROUP = ["primary_category", "rating", "user_rating"]


def get_films_with_release_year(catalog: FilmCatalog) -> DataFrame:
    """Return the staged films with a `release_year` column."""
    return catalog.films.withColumn("release_year", year("release_date"))


def get_films_with_primary_category(catalog: FilmCatalog) -> DataFrame:
    """Return films with `release_year` and `primary_category`, their first genre in code point order."""
    primary_genres = catalog.genre_links.groupBy("film_id").agg(
        F.min("category_name").alias("primary_category")
    )
    return (
        get_films_with_release_year(catalog)
        .join(primary_genres, "film_id", "left")
        .fillna({"primary_category": DEFAULT_CATEGORY})
    )


def films_by_genre(catalog: FilmCatalog) -> DataFrame:
    """Return one row per film and genre, including `release_year`."""
    return catalog.film_genres.join(get_films_with_release_year(catalog), "film_id")


def cast_names(
    credits: DataFrame, actors: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Return the sorted `cast_names` array and distinct actor count per film id, ignoring unknown actors."""
    # Shuffle before aggregating: a task holds about one name per film, so partial lists would be larger than the rows.
    actor_credits = repartition_by_key(
        credits.join(actors, "actor_id"), "film_id", buckets
    )
    return actor_credits.groupBy("film_id").agg(
        collect_sorted("actor_name").alias("cast_names"),
        array_size(collect_set("actor_id")).alias("cast_size"),
    )


def film_lists(catalog: FilmCatalog, buckets: int | None = None) -> DataFrame:
    """Return films with `release_year` and the sorted arrays `genres` and `cast_names`, each null when empty.

    Both bridge tables are aggregated to one row per film before joining, which avoids fan-out.
    `unnamed_genres` counts the links excluded from `genres` because their name is null.
    """
    films, links = (
        repartition_by_key(df, "film_id", buckets)
        for df in (get_films_with_release_year(catalog), catalog.genre_links)
    )
    genres = links.groupBy("film_id").agg(
        collect_sorted("category_name").alias("genres"),
        count_if(isnull("category_name")).alias("unnamed_genres"),
    )
    casts = cast_names(catalog.credits, catalog.actors, buckets)
    return films.join(genres, "film_id", "left").join(casts, "film_id", "left")


def dim_films(catalog: FilmCatalog, lists: Bucketed | None = None) -> DataFrame:
    """Build the film dimension with rating tier, primary genre, and genre and cast lists that retain duplicates."""
    films = film_lists(catalog) if lists is None else lists.rows
    return films.select(
        "film_id",
        "title",
        "release_date",
        "release_year",
        col("rating").alias("mpaa_rating"),
        col("price").alias("rental_price"),
        "user_rating",
        rating_tier().alias("rating_tier"),
        _primary_category(),
        fill_null(join_values("genres"), EMPTY_LIST_PLACEHOLDER).alias(
            "all_categories"
        ),
        _count_or_zero(array_size("genres")).alias("total_genres"),
        _count_or_zero("cast_size").alias("total_cast_members"),
        fill_null(join_values("cast_names"), EMPTY_LIST_PLACEHOLDER).alias(
            "cast_roster"
        ),
    )


def fct_films(catalog: FilmCatalog, lists: Bucketed | None = None) -> DataFrame:
    """Build the wide film fact table with deduplicated genre and cast lists, and catalog and release year ranks."""
    sort_keys = [*desc_sort_keys("user_rating", "price"), "film_id"]
    if lists is None:
        ranked = with_row_number(
            film_lists(catalog),
            "cohort_year_rank",
            sort_keys,
            ["release_year"],
            get_films_with_release_year(catalog),
        )
    else:
        ranked = with_row_number(
            lists.rows, "cohort_year_rank", sort_keys, ["release_year"]
        )
        if lists.keyed:
            ranked = preserve_bucketing(lists.rows, ranked, "film_id")
    return with_rating_rank(ranked, catalog.films, "catalog_rating_rank").select(
        "film_id",
        "title",
        "release_date",
        "release_year",
        "price",
        "rating",
        "user_rating",
        join_distinct_values("cast_names").alias("cast_list"),
        _count_or_zero("cast_size").alias("total_actors"),
        join_distinct_values("genres").alias("categories"),
        "catalog_rating_rank",
        "cohort_year_rank",
    )


def fct_film_ratings(catalog: FilmCatalog, lists: Bucketed | None = None) -> DataFrame:
    """Compute each film's ranks, quartile, and benchmarks for its genre and MPAA rating.

    Unrated films rank first, and row number ties are broken by ascending film id. Films are sliced in that
    order, so the overall and per-year row numbers need only one shuffle and a small table of offsets.
    """
    films = get_films_with_release_year(catalog)
    categorized = (
        lists.rows.select(*films.columns, _primary_category())
        if lists
        else get_films_with_primary_category(catalog)
    )
    rating_window = SlicedWindow(films, [], rating_order())
    lookups = [
        _compute_peer_metrics(categorized),
        _compute_slice_offsets(rating_window.sliced(films)),
    ]
    peer_metrics, slice_offsets = run_in_parallel(
        films.sparkSession, stored_lookup, lookups
    )

    def row_number_in_slice(*partition_by: str) -> Column:
        return row_number().over(
            Window.partitionBy("_slice", *partition_by).orderBy(*rating_order())
        )

    ranked = rating_window.sliced(categorized).repartition("_slice")
    ranked = ranked.withColumns(
        {
            "in_slice": row_number_in_slice(),
            "in_year": row_number_in_slice("release_year"),
        }
    )
    ranked = join_lookup(ranked, slice_offsets, ["_slice", "release_year"]).withColumns(
        {
            "rank_in_release_year": expr("ahead_in_year + in_year"),
            "rating_quartile": tile_for_position(
                "ahead + in_slice", "all_films", QUARTILES
            ),
        }
    )
    if lists and lists.keyed:
        ranked = preserve_bucketing(categorized, ranked, "film_id")
    return join_lookup(ranked, peer_metrics, PEER_GROUP).select(
        "film_id",
        "title",
        "release_date",
        "release_year",
        col("rating").alias("mpaa_rating"),
        "primary_category",
        col("price").alias("rental_price"),
        "user_rating",
        rating_tier().alias("rating_tier"),
        "overall_rating_rank",
        "category_rating_rank",
        "rank_in_release_year",
        "category_avg_rating",
        "rating_vs_category_benchmark",
        "rating_quartile",
        "mpaa_tier_avg_price",
    )


def rating_order() -> list[Column]:
    """Return `SlicedWindow` sort keys that order films by descending user rating, then film id."""
    return [*desc_sort_keys("user_rating"), col("film_id")]


def with_rating_rank(df: DataFrame, films: DataFrame, rank_column: str) -> DataFrame:
    """Add the dense rank of each row's `user_rating` among the user ratings in `films`."""
    ranks = (
        films.select("user_rating")
        .distinct()
        .withColumn(rank_column, dense_rank(["user_rating"]))
    )
    # Safe to broadcast: a decimal(3,1) has fewer than 2,000 values, regardless of catalog size.
    return join_lookup(df, broadcast(ranks), ["user_rating"])


def compute_category_benchmarks(categorized: DataFrame) -> DataFrame:
    """Compute the rank, category average and difference from that average per primary category and user rating."""
    rating_totals = categorized.groupBy("primary_category", "user_rating").agg(
        *_score_totals()
    )
    return rating_totals.select(
        "primary_category", "user_rating", *_category_benchmark_columns()
    )


def _primary_category() -> Column:
    return fill_null(get("genres", 0), DEFAULT_CATEGORY).alias("primary_category")


def _score_totals() -> list[Column]:
    return [
        total("user_rating").alias("score_total"),
        count("user_rating").alias("rated"),
    ]


def _category_benchmark_columns() -> list[Column]:
    category_window = Window.partitionBy("primary_category")
    category_avg = safe_divide_unrounded(
        F.sum("score_total").over(category_window), F.sum("rated").over(category_window)
    )
    return [
        dense_rank(["user_rating"], ["primary_category"]).alias("category_rating_rank"),
        category_avg.cast(MEAN_RATING).alias("category_avg_rating"),
        (col("user_rating") - category_avg)
        .cast(MEAN_RATING)
        .alias("rating_vs_category_benchmark"),
    ]


def _compute_peer_metrics(categorized: DataFrame) -> DataFrame:
    """Compute dense ranks and rating and price benchmarks per genre, MPAA rating and user rating."""
    price_aggregates = [
        total("price").alias("price_total"),
        count("price").alias("priced"),
    ]
    mpaa_window = Window.partitionBy("rating")
    mpaa_avg_price = safe_divide(
        F.sum("price_total").over(mpaa_window), F.sum("priced").over(mpaa_window), PRICE
    )
    return (
        categorized.groupBy(*PEER_GROUP)
        .agg(*_score_totals(), *price_aggregates)
        .withColumn("overall_rating_rank", dense_rank(["user_rating"]))
        .select(
            *PEER_GROUP,
            "overall_rating_rank",
            *_category_benchmark_columns(),
            mpaa_avg_price.alias("mpaa_tier_avg_price"),
        )
    )


def _compute_slice_offsets(sliced: DataFrame) -> DataFrame:
    """For each slice and release year, count the films in preceding slices, both overall and within that year."""

    def count_preceding(*partition_by: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_by)
            .orderBy("_slice")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return fill_null(F.sum("count").over(preceding_window), 0)

    counts = sliced.groupBy("_slice", "release_year").count()
    offsets = counts.withColumns(
        {
            "ahead": count_preceding(),
            "all_films": F.sum("count").over(Window.partitionBy()),
        }
    )
    return offsets.withColumn("ahead_in_year", count_preceding("release_year")).drop(
        "count"
    )


def _count_or_zero(size: ColumnOrName) -> Column:
    return fill_null(size, 0).cast("long")
