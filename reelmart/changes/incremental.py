"""Incrementally update stored marts from both change feeds, recomputing only the affected rows.

Each run commits the replicas, the feed checkpoints and the mart atomically, so it is idempotent and
can be interrupted at any point.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmart.changes.replicas import CREDIT_REPLICA, FILM_REPLICA
from reelmart.plans.actor_marts import (
    MARKET_COLUMNS,
    actor_figures,
    fct_actors_summary,
    with_market_metrics,
)
from reelmart.plans.film_marts import dim_films
from reelmart.plans.staging import FilmCatalog
from reelmart.session import run_in_parallel
from reelmart.sources.keyed import KeyedTable
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.sources.store import TableStore, Transaction
from reelmart.sources.tables import FILM_ACTORS, FILMS

DIM_FILMS = KeyedTable("dim_films", ["film_id"])
ACTORS_SUMMARY = "fct_actors_summary"
REPLICAS = {FILMS.name: FILM_REPLICA, FILM_ACTORS.name: CREDIT_REPLICA}


@dataclass(frozen=True)
class ChangeSet:
    """The catalog after applying a run's changes, plus the film and credit rows that were upserted or deleted."""

    catalog: FilmCatalog
    films: DataFrame
    credits: DataFrame


def incremental_dim_films(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the stored film dimension, building it first if the store is new."""
    store = TableStore(spark, store_dir)
    _run_incremental_update(
        store, data_dir, DIM_FILMS.name, dim_films, _update_dim_films
    )
    return DIM_FILMS.read(store)


def incremental_actors_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the stored actor summary, building it first if the store is new."""
    store = TableStore(spark, store_dir)
    _run_incremental_update(
        store, data_dir, ACTORS_SUMMARY, fct_actors_summary, _update_actors_summary
    )
    return store.read(ACTORS_SUMMARY)


def _update_dim_films(update: Transaction, changed: ChangeSet) -> None:
    affected_film_ids = (
        changed.films.select("film_id")
        .union(changed.credits.select("film_id"))
        .distinct()
    )
    DIM_FILMS.patch(
        update,
        dim_films(changed.catalog.limited_to(affected_film_ids)),
        deletes=changed.films.filter("deleted"),
    )


def _update_actors_summary(update: Transaction, changed: ChangeSet) -> None:
    """Recompute film metrics for affected actors only, then re-rank all actors, since any rank may shift."""
    affected_credits = changed.catalog.limited_to(
        changed.films.select("film_id")
    ).credits
    affected_actor_ids = materialize(
        affected_credits.select("actor_id")
        .union(changed.credits.select("actor_id"))
        .distinct()
    )
    unchanged_metrics = (
        update.read(ACTORS_SUMMARY)
        .drop(*MARKET_COLUMNS)
        .join(affected_actor_ids, "actor_id", "left_anti")
    )
    metrics = unchanged_metrics.unionByName(
        actor_figures(changed.catalog.limited_to(affected_actor_ids))
    )
    update.replace(ACTORS_SUMMARY, with_market_metrics(materialize(metrics)))


def _run_incremental_update(
    store: TableStore,
    data_dir: str,
    mart_name: str,
    build_mart: Callable[[FilmCatalog], DataFrame],
    update_mart: Callable[[Transaction, ChangeSet], None],
) -> None:
    spark = store.spark
    if store.tables and mart_name not in store.tables:
        raise ValueError(
            f"{store.root} belongs to another job; {mart_name} needs a store of its own"
        )
    snapshot = FilmCatalog.at(spark, data_dir)
    store.start_with(
        {
            mart_name: lambda: build_mart(snapshot),
            FILMS.name: lambda: FILM_REPLICA.first_rows(snapshot.raw(FILMS.name)),
            FILM_ACTORS.name: lambda: CREDIT_REPLICA.first_rows(
                snapshot.raw(FILM_ACTORS.name)
            ),
        }
    )
    with scratch_scope(spark), store.update() as update:
        films, credits = run_in_parallel(
            spark, lambda replica: replica.catch_up(update, data_dir), REPLICAS.values()
        )
        if update.written:
            catalog = FilmCatalog(
                lambda name: (
                    REPLICAS[name].read(update)
                    if name in REPLICAS
                    else snapshot.raw(name)
                )
            )
            update_mart(update, ChangeSet(catalog, films, credits))
    store.tidy()
