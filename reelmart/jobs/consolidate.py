"""Merge each group of duplicate films into one record, so that the marts count each film once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, min_by, struct

from reelmart.functions.text import upper
from reelmart.operators.joins import join_lookup, broadcast_if_small
from reelmart.plans.staging import FilmCatalog
from reelmart.quality.duplicates import find_duplicate_films
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.sources.store import TableStore
from reelmart.sources.tables import FILM_ACTORS, FILM_CATEGORY, FILMS

MERGED_FILMS = "merged_films"
COALESCED_COLUMNS = ["price", "rating", "user_rating"]


def consolidate(store: TableStore, catalog: FilmCatalog) -> None:
    """Merge duplicate films and write the resulting films, credits and genre links.

    The film with the lowest id survives, and its nulls are filled from its duplicates in id order. Their
    credits and genre links are remapped to it. Actors and genres are deduplicated per film, while orphan links
    are left unchanged. `merged_films` maps each removed `film_id` to its `survivor_id`.
    """
    films = catalog.raw(FILMS.name)
    with scratch_scope(store.spark), store.update() as txn:
        survivor_lookup = materialize(
            find_duplicate_films(films).selectExpr(
                "film_id", "first_film_id AS survivor_id"
            )
        )

        def with_survivor_id(name: str) -> DataFrame:
            return join_lookup(
                catalog.raw(name),
                broadcast_if_small(survivor_lookup),
                ["film_id"],
                "left",
            )

        outputs = {
            MERGED_FILMS: survivor_lookup.filter("film_id <> survivor_id"),
            FILMS.name: _merge_duplicate_films(with_survivor_id(FILMS.name)),
            FILM_ACTORS.name: _remap_credits(with_survivor_id(FILM_ACTORS.name)),
            FILM_CATEGORY.name: _remap_genre_links(
                with_survivor_id(FILM_CATEGORY.name), films
            ),
        }
        run_in_parallel(
            store.spark, lambda name: txn.replace(name, outputs[name]), outputs
        )


def consolidate_films(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the consolidated catalog and return each film with its group size, credit count and link count."""
    store = TableStore(spark, store_dir)
    consolidate(store, FilmCatalog.at(spark, data_dir))
    survivor_ids = store.read(MERGED_FILMS).selectExpr("survivor_id AS film_id")
    count_dfs = [
        survivor_ids.groupBy("film_id").agg(expr("count(*) + 1 AS group_size")),
        store.read(FILM_ACTORS.name)
        .groupBy("film_id")
        .agg(count("*").alias("credit_count")),
        store.read(FILM_CATEGORY.name)
        .groupBy("film_id")
        .agg(count("*").alias("link_count")),
    ]
    report = store.read(FILMS.name)
    for count_df in count_dfs:
        report = report.join(count_df, "film_id", "left")
    return report.fillna({"group_size": 1, "credit_count": 0, "link_count": 0})


def _merge_duplicate_films(films: DataFrame) -> DataFrame:
    """Merge each duplicate group into one row. Films without duplicates bypass the aggregation."""
    survivor_aggs = [
        min_by(name, "film_id").alias(name) for name in ("title", "release_date")
    ]
    coalesce_aggs = [
        expr(f"min_by({name}, film_id) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in COALESCED_COLUMNS
    ]
    merged = (
        films.filter("survivor_id IS NOT NULL")
        .groupBy("survivor_id")
        .agg(*survivor_aggs, *coalesce_aggs)
    )
    unique_films = films.filter("survivor_id IS NULL").drop("survivor_id")
    return unique_films.unionByName(merged.withColumnRenamed("survivor_id", "film_id"))


def _remap_credits(credits: DataFrame) -> DataFrame:
    return credits.selectExpr(
        "nvl(survivor_id, film_id) AS film_id", "actor_id"
    ).distinct()


def _remap_genre_links(links: DataFrame, films: DataFrame) -> DataFrame:
    remapped = links.withColumn("film_id", coalesce("survivor_id", "film_id"))
    flagged = join_lookup(
        remapped, films.selectExpr("film_id", "true AS is_known"), ["film_id"], "left"
    )
    grouped = flagged.groupBy(
        "film_id", upper("category_name"), expr("if(is_known, NULL, category_id)")
    )
    return grouped.agg(
        F.min(struct("category_id", "category_name")).alias("first")
    ).select("first.category_id", "film_id", "first.category_name")
