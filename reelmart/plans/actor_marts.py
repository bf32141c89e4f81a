"""Marts with one row per actor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    posexplode_outer,
    when,
)

from reelmart.functions.columns import fill_null
from reelmart.functions.numbers import (
    MEAN_RATING,
    PRICE,
    to_hundredths,
    mean_price,
    mean_rating,
    safe_divide,
    total,
)
from reelmart.functions.times import year_span
from reelmart.operators.grouping import (
    repartition_by_key,
    get_top_value_per_key,
    union_by_name,
)
from reelmart.operators.joins import (
    Bucketed,
    KeySalter,
    join_lookup,
    preserve_bucketing,
)
from reelmart.operators.ranking import (
    TIE_COUNT_COLUMN,
    desc_sort_keys,
    with_row_number,
    percentile,
)
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.scratch import materialize

# Fallback specialty when none of an actor's films has a genre.
DEFAULT_SPECIALTY = "GENERAL"

NAME_COLUMNS = ["actor_id", "actor_name", "first_name", "last_name"]
MARKET_COLUMNS = [
    "actor_productivity_rank",
    "rating_percentile",
    "market_avg_actor_rating",
]


def join_credits_to_films(
    credits: DataFrame, films: DataFrame, salter: KeySalter | None = None
) -> DataFrame:
    """Deduplicate credits and join them to films. `copies` counts occurrences, including duplicates from faulty loads.

    Credits are shuffled once: deduplication and the join share a partitioning, and hot film ids are salted.
    """
    salter = salter or KeySalter(credits, "film_id")
    salted = salter.dealt(credits).repartition(*salter.key)
    deduplicated = salted.groupBy(*salted.columns).agg(count("*").alias("copies"))
    return deduplicated.join(salter.copied(films), salter.key).drop("_salt")


def actor_figures(catalog: FilmCatalog) -> DataFrame:
    """Return every actor with their film count, averages and release dates, ignoring unknown films.

    Credits are aggregated per actor before names are joined, so even a heavily skewed actor
    produces only one row per task. As with duplicate genre links, a duplicate credit counts once in
    the film count and once per occurrence in the averages.
    """
    metrics = (
        join_credits_to_films(
            catalog.credits,
            catalog.films.select("film_id", "release_date", "price", "user_rating"),
        )
        .groupBy("actor_id")
        .agg(
            count("*").alias("total_films"),
            mean_price(weight="copies").alias("avg_film_price"),
            mean_rating(weight="copies").alias("avg_user_rating"),
            F.max("user_rating").alias("best_film_rating"),
            F.min("release_date").alias("first_film_date"),
            F.max("release_date").alias("latest_film_date"),
        )
    )
    return catalog.actors.join(metrics, "actor_id", "left").fillna({"total_films": 0})


def genre_specialties(catalog: FilmCatalog) -> DataFrame:
    """Return each actor's most frequent `category_name` across their films' genre links, breaking ties by name."""
    film_link_counts = _count_film_genre_links(catalog).join(
        catalog.films, "film_id", "left_semi"
    )
    actor_link_counts = (
        join_lookup(catalog.credits, film_link_counts, ["film_id"])
        .groupBy("actor_id", "category_name")
        .agg(F.sum("links").alias("links"))
    )
    return get_top_value_per_key(
        actor_link_counts, "actor_id", "category_name", "links"
    )


def actor_careers(
    catalog: FilmCatalog, buckets: int | None = None, lists: Bucketed | None = None
) -> DataFrame:
    """Compute the `actor_figures` columns and each actor's `main_genre` in one pass over the credits.

    Credits for hot actor ids are pre-aggregated map-side. The rest are shuffled unaggregated: a task holds
    about one credit per actor, so partial aggregates per genre would be several times larger.
    Pass the materialized film `lists` to avoid joining films to genres again.
    """
    films = _films_with_genres(catalog, lists).select(
        "film_id", "release_date", "price", "user_rating", "genres"
    )
    salter = KeySalter(catalog.credits, "film_id", also_probed=["actor_id"])
    film_credits = join_credits_to_films(catalog.credits, films, salter)
    is_hot_actor = salter.frequent["actor_id"]
    credit_splits = [
        film_credits.filter(is_hot_actor),
        repartition_by_key(film_credits.filter(~is_hot_actor), "actor_id", buckets),
    ]
    careers = repartition_by_key(
        union_by_name(map(_aggregate_careers, credit_splits)), "actor_id", buckets
    )
    return (
        repartition_by_key(catalog.actors, "actor_id", buckets)
        .join(careers, "actor_id", "left")
        .fillna({"total_films": 0})
    )


def dim_actors(catalog: FilmCatalog, careers: Bucketed | None = None) -> DataFrame:
    """Build the actor dimension with film count, career span and most frequently linked genre."""
    actors = actor_careers(catalog) if careers is None else careers.rows
    return actors.select(
        *NAME_COLUMNS,
        col("total_films").alias("total_films_credited"),
        col("first_film_date").alias("career_debut_date"),
        col("latest_film_date").alias("career_latest_date"),
        year_span("first_film_date", "latest_film_date").alias("career_span_years"),
        fill_null("main_genre", DEFAULT_SPECIALTY).alias("primary_genre_specialty"),
    )


def fct_actors_summary(
    catalog: FilmCatalog, careers: Bucketed | None = None
) -> DataFrame:
    """Build the actor summary with each actor's metrics and ranking among all actors."""
    if careers is None:
        return with_market_metrics(materialize(actor_figures(catalog)))
    return with_market_metrics(careers.rows.drop("main_genre"), bucketed=careers.keyed)


def with_market_metrics(metrics: DataFrame, bucketed: bool = False) -> DataFrame:
    """Add productivity rank, rating percentile and market average rating. `metrics` should be materialized.

    Actors with no rated films are treated as the highest rated. Rank ties are broken by ascending actor id.
    Set `bucketed` to preserve the bucketing of an input bucketed by a unique, non-null actor id.
    """
    sort_keys = [*desc_sort_keys("total_films", "avg_user_rating"), "actor_id"]
    ranked = with_row_number(metrics, "actor_productivity_rank", sort_keys)
    if bucketed:
        ranked = preserve_bucketing(metrics, ranked, "actor_id")
    # Safe to broadcast: a decimal(4,2) has fewer than 20,000 values, regardless of the number of actors.
    enriched = join_lookup(
        ranked, broadcast(compute_rating_percentiles(metrics)), ["avg_user_rating"]
    )
    return enriched.select(*metrics.columns, *MARKET_COLUMNS)


def compute_rating_percentiles(metrics: DataFrame) -> DataFrame:
    """Return each distinct `avg_user_rating` with its percentile and the unweighted average over all actors."""
    rating_totals = metrics.groupBy("avg_user_rating").agg(
        count("*").alias(TIE_COUNT_COLUMN),
        count("avg_user_rating").alias("rated"),
        total("avg_user_rating").alias("rating_total"),
    )
    global_window = Window.partitionBy()
    market_avg = safe_divide(
        F.sum("rating_total").over(global_window),
        F.sum("rated").over(global_window),
        MEAN_RATING,
    )
    return rating_totals.select(
        "avg_user_rating",
        percentile("avg_user_rating").alias("rating_percentile"),
        market_avg.alias("market_avg_actor_rating"),
    )


def _films_with_genres(catalog: FilmCatalog, lists: Bucketed | None) -> DataFrame:
    """Return films with a `genres` array holding one entry per genre link, including null names."""
    if lists is not None:
        null_genres = expr("array_repeat(string(NULL), int(unnamed_genres))")
        return lists.rows.withColumn("genres", concat("genres", null_genres))
    links = repartition_by_key(catalog.genre_links, "film_id")
    genres = links.groupBy("film_id").agg(
        expr("collect_list(struct(category_name)).category_name AS genres")
    )
    return catalog.films.join(genres, "film_id", "left")


def _aggregate_careers(credited: DataFrame) -> DataFrame:
    """Aggregate credits per actor. Links count for every genre of a film; other totals only for its first."""
    weight = expr("if(nvl(place, 0) = 0, copies, 0)")
    return (
        credited.select("*", posexplode_outer("genres").alias("place", "category_name"))
        .groupBy("actor_id", "category_name")
        .agg(
            count_if(weight > 0).alias("films"),
            expr("sum(nvl2(place, copies, 0)) AS links"),
            F.sum(to_hundredths("price") * weight).alias("prices"),
            F.sum(when(isnotnull("price"), weight)).alias("priced"),
            F.sum(to_hundredths("user_rating") * weight).alias("scores"),
            F.sum(when(isnotnull("user_rating"), weight)).alias("rated"),
            F.max("user_rating").alias("best"),
            F.min("release_date").alias("debut"),
            F.max("release_date").alias("latest"),
        )
        .groupBy("actor_id")
        .agg(
            F.sum("films").alias("total_films"),
            safe_divide(F.sum("prices"), F.sum("priced") * 100, PRICE).alias(
                "avg_film_price"
            ),
            safe_divide(F.sum("scores"), F.sum("rated") * 100, MEAN_RATING).alias(
                "avg_user_rating"
            ),
            F.max("best").alias("best_film_rating"),
            F.min("debut").alias("first_film_date"),
            F.max("latest").alias("latest_film_date"),
            expr(
                "(min(struct(-links, category_name)) FILTER (WHERE links > 0)).category_name AS main_genre"
            ),
        )
    )


def _count_film_genre_links(catalog: FilmCatalog) -> DataFrame:
    return catalog.genre_links.groupBy("film_id", "category_name").agg(
        count("*").alias("links")
    )
