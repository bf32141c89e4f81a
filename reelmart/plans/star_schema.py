"""Definitions of the twelve star schema models and the job that builds them in a warehouse."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.joins import Bucketed
from reelmart.plans.actor_marts import actor_careers, dim_actors, fct_actors_summary
from reelmart.plans.category_marts import dim_categories, fct_category_summary
from reelmart.plans.film_marts import dim_films, fct_film_ratings, fct_films, film_lists
from reelmart.plans.progress import BuildProgress
from reelmart.plans.staging import INTERMEDIATE_VIEWS, STAGING_VIEWS, FilmCatalog
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import scratch_scope
from reelmart.sources.tables import (
    ACTORS,
    CATALOG_TABLES,
    FILM_ACTORS,
    FILM_CATEGORY,
    FILMS,
    Table,
)
from reelmart.sources.warehouse import Layout, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A model materialized as a table. Marts built together compute a shared `rollup` only once.

    The rollup uses the same bucketing as those marts, which avoids an extra shuffle.
    """

    build: Callable[..., DataFrame]
    sources: Sequence[Table]
    layout: Layout
    rollup: Callable[..., DataFrame] | None = None


GENRE_YEAR_LAYOUT = Layout("film_id", ["primary_category", "release_year"])

MARTS = {
    "dim_films": Mart(dim_films, CATALOG_TABLES, GENRE_YEAR_LAYOUT, film_lists),
    "dim_actors": Mart(
        dim_actors, CATALOG_TABLES, Layout("actor_id", ["actor_name"]), actor_careers
    ),
    "dim_categories": Mart(dim_categories, [FILM_CATEGORY], Layout("category_name")),
    "fct_film_ratings": Mart(
        fct_film_ratings, [FILMS, FILM_CATEGORY], GENRE_YEAR_LAYOUT, film_lists
    ),
    "fct_films": Mart(
        fct_films,
        CATALOG_TABLES,
        Layout("film_id", ["release_year", "user_rating"]),
        film_lists,
    ),
    "fct_actors_summary": Mart(
        fct_actors_summary,
        [FILMS, ACTORS, FILM_ACTORS],
        Layout("actor_id", ["actor_productivity_rank"]),
        actor_careers,
    ),
    "fct_category_summary": Mart(
        fct_category_summary, [FILMS, FILM_CATEGORY], Layout("category_name")
    ),
}
# Maps a rollup to the upstream rollup it reuses if the build materializes both. Otherwise it reads the raw tables.
ROLLUP_DEPENDENCIES = {actor_careers: film_lists}
VIEWS = {**STAGING_VIEWS, **INTERMEDIATE_VIEWS}
LAYERS = {
    **dict.fromkeys(STAGING_VIEWS, "staging"),
    **dict.fromkeys(INTERMEDIATE_VIEWS, "intermediate"),
    **dict.fromkeys(MARTS, "marts"),
}
MODELS = tuple(LAYERS)


def build(
    warehouse: Warehouse, models: Collection[str] = MODELS, run_id: str | None = None
) -> None:
    """Build and publish the given models from the warehouse's raw tables, overwriting previous versions.

    Marts are independent, so they are built in parallel. Each is published separately after key validation.
    A failed mart keeps its previous data, and its error is raised once the other marts finish.
    Retrying with the same `run_id` reuses completed marts and rollups, unless the raw tables were replaced.
    """
    if unknown_models := sorted(set(models) - set(MODELS)):
        raise ValueError(f"Unknown models: {', '.join(unknown_models)}")
    if views := _resolve_view_dependencies([name for name in VIEWS if name in models]):
        warehouse.publish_views(views)
    if marts := [name for name in MARTS if name in models]:
        _build_marts(warehouse, marts, run_id)


def get_model_sources(models: Collection[str]) -> list[Table]:
    """Return the raw tables that the given models depend on."""
    view_sql = " ".join(
        _resolve_view_dependencies([name for name in VIEWS if name in models]).values()
    )
    mart_sources = {
        table for name in MARTS if name in models for table in MARTS[name].sources
    }
    return [
        table
        for table in CATALOG_TABLES
        if table in mart_sources or f"{{{table.name}}}" in view_sql
    ]


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return the row, column and null counts of each published model."""

    def describe_model(name: str) -> DataFrame:
        model_df = warehouse.read(name)
        null_count_sql = " + ".join(
            f"count_if(`{column}` IS NULL)" for column in model_df.columns
        )
        stats_df = model_df.agg(
            count("*").alias("row_count"),
            lit(len(model_df.columns)).alias("column_count"),
            expr(null_count_sql).alias("null_cells"),
        )
        stored_as = "view" if name in warehouse.views else "table"
        return prepend_literal_columns(
            stats_df, model_name=name, layer=LAYERS[name], stored_as=stored_as
        )

    return union_by_name(map(describe_model, MODELS))


def _resolve_view_dependencies(views: Sequence[str]) -> dict[str, str]:
    """Return the SQL for the given views and their upstream staging views, in dependency order."""
    return {
        name: query
        for name, query in VIEWS.items()
        if name in views or any(f"{{{name}}}" in VIEWS[view] for view in views)
    }


def _build_marts(
    warehouse: Warehouse, mart_names: Sequence[str], run_id: str | None
) -> None:
    catalog = FilmCatalog(warehouse.read)
    input_tables = [
        table.name for table in CATALOG_TABLES if table.name in warehouse.store.tables
    ]
    num_buckets = warehouse.buckets_for(input_tables)
    progress = BuildProgress(warehouse, run_id, input_tables, num_buckets)
    mart_groups = defaultdict(list)
    for name in mart_names:
        mart_groups[MARTS[name].rollup or name].append(name)
    pending_marts = {
        key: [name for name in group if not progress.finished(name)]
        for key, group in mart_groups.items()
    }
    rollup_futures = {
        key: Future()
        for key, group in mart_groups.items()
        if len(group) > 1 and pending_marts[key]
    }

    def materialize_rollup(mart: Mart) -> Bucketed:
        future = rollup_futures[mart.rollup]
        upstream_future = rollup_futures.get(ROLLUP_DEPENDENCIES.get(mart.rollup))
        upstream_args = (
            [upstream_future.result()]
            if upstream_future and not upstream_future.exception()
            else []
        )
        build_rollup = partial(mart.rollup, catalog, num_buckets, *upstream_args)
        key = mart.layout.key
        try:
            future.set_result(
                Bucketed(progress.rollup(mart.rollup.__name__, build_rollup, key), key)
            )
        except BaseException as error:
            future.set_exception(error)
        return future.result()

    def build_mart_group(group: Sequence[str]) -> None:
        first_mart = MARTS[group[0]]
        rollup_args = (
            [materialize_rollup(first_mart)]
            if first_mart.rollup in rollup_futures
            else []
        )

        def publish_mart(name: str) -> None:
            warehouse.publish_table(
                name,
                MARTS[name].build(catalog, *rollup_args),
                MARTS[name].layout,
                num_buckets,
            )
            progress.record(name)
            log.info("Published %s", name)

        run_in_parallel(warehouse.spark, publish_mart, group)

    with scratch_scope(warehouse.spark):
        run_in_parallel(
            warehouse.spark, build_mart_group, filter(None, pending_marts.values())
        )
    progress.release()
