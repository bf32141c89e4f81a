"""Incrementally maintain the films table and the genre summary from the film change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.changes.replicas import FILM_REPLICA
from reelmart.functions.numbers import RATING
from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.joins import join_lookup
from reelmart.operators.pruning import build_key_range_filter
from reelmart.plans.category_marts import (
    MEASURE_COLUMNS,
    AGGREGATE_KEY,
    score_tallies,
    build_category_summary,
)
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.store import TableStore, Transaction
from reelmart.sources.tables import FILM_CHANGES, FILMS
from reelmart.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    for_each_micro_batch,
    read_feed,
)

GENRE_LINKS = "genre_links"
SCORE_AGGREGATES = "score_tallies"
CATEGORY_SUMMARY = "fct_category_summary"


def stream_film_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply each micro-batch's inserts, updates and deletes to the stored films table, and return the table."""
    store = TableStore(spark, store_dir)
    store.start_with(
        {FILMS.name: lambda: FILM_REPLICA.first_rows(FILMS.read(spark, data_dir))}
    )
    for_each_micro_batch(
        read_feed(spark, FILM_CHANGES, data_dir, pace), store, pace, FILM_REPLICA.apply
    )
    return FILM_REPLICA.read(store)


def stream_category_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the stored genre summary after each micro-batch, and return it.

    Only changed films are aggregated: their old values are subtracted and their new values added.
    A replayed batch changes no films, so it leaves the aggregates unchanged. The genre links are static
    and are written once, sorted by film, so each batch reads only the links in its film id ranges.
    """
    store = TableStore(spark, store_dir)
    catalog = FilmCatalog.at(spark, data_dir)
    store.start_with(
        {
            FILMS.name: lambda: FILM_REPLICA.first_rows(catalog.raw(FILMS.name)),
            GENRE_LINKS: lambda: catalog.genre_links.orderBy("film_id", "category_id"),
            SCORE_AGGREGATES: lambda: score_tallies(catalog.genre_links, catalog.films),
        }
    )

    def update_summary(txn: Transaction, batch_df: DataFrame) -> None:
        changed_films = FILM_REPLICA.apply(txn, batch_df)
        range_filter = build_key_range_filter(changed_films, "film_id")
        previous_films = FILM_REPLICA.read(store, range_filter).join(
            changed_films, "film_id", "left_semi"
        )
        signed_films = union_by_name(
            [
                prepend_literal_columns(previous_films, sign=-1),
                prepend_literal_columns(changed_films.filter("NOT deleted"), sign=1),
            ]
        )
        links = join_lookup(
            store.read(GENRE_LINKS).filter(range_filter),
            changed_films.select("film_id"),
            ["film_id"],
            "left_semi",
        )
        deltas = score_tallies(
            links,
            signed_films.withColumn("user_rating", col("user_rating").cast(RATING)),
            col("sign"),
        )
        grouped = union_by_name([store.read(SCORE_AGGREGATES), deltas]).groupBy(
            *AGGREGATE_KEY
        )
        aggregates = grouped.agg(
            *[F.sum(name).alias(name) for name in MEASURE_COLUMNS]
        ).filter("films > 0")
        txn.replace(
            CATEGORY_SUMMARY,
            build_category_summary(txn.replace(SCORE_AGGREGATES, aggregates)),
        )

    for_each_micro_batch(
        read_feed(spark, FILM_CHANGES, data_dir, pace), store, pace, update_summary
    )
    store.start_with(
        {CATEGORY_SUMMARY: lambda: build_category_summary(store.read(SCORE_AGGREGATES))}
    )
    return store.read(CATEGORY_SUMMARY)
