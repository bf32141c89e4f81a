"""Query plans for large tables must prune scans, split skewed keys, and return the same rows as small-table plans."""

from __future__ import annotations

import pytest

from reelmart.definitions import get_sql_by_name
from reelmart.operators.checks import Relationship
from reelmart.plans.actor_marts import actor_figures, dim_actors, genre_specialties
from reelmart.plans.film_marts import dim_films, fct_film_ratings
from reelmart.plans.models import create_warehouse_with_models, int_films_actors
from reelmart.plans.staging import FilmCatalog
from reelmart.plans.star_schema import MARTS
from reelmart.quality.assertions import ASSERTIONS
from reelmart.reports.listings import (
    billing,
    certified_films_since,
    films_above_their_year,
)
from reelmart.reports.standings import (
    certificate_price_benchmarks,
    certificate_price_deviations,
    price_percentiles,
)
from reelmart.reports.totals import certificate_means
from tests.catalogs import film, write_catalog
from tests.comparison import assert_matches_sql
from tests.execution import (
    LARGE_DATA_SETTINGS,
    final_plan,
    rows_read,
    rows_shuffled,
    collect_task_metrics,
)


@pytest.mark.parametrize(
    "settings",
    [
        {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "5"},
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.shuffle.partitions": "1",
        },
    ],
)
def test_mart_results_are_independent_of_physical_plan(
    spark, awkward_dir, configure, settings
):
    configure(settings)
    warehouse = create_warehouse_with_models(spark, awkward_dir, models=MARTS)
    for name in MARTS:
        assert_matches_sql(warehouse.read(name), get_sql_by_name(name), awkward_dir)


@pytest.mark.parametrize(
    "rollup", [dim_films, genre_specialties, FilmCatalog.known_credits]
)
def test_credit_joins_split_skewed_actor_or_film_keys(
    spark, clean_dir, configure, rollup
):
    configure(LARGE_DATA_SETTINGS)
    credits_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, xxhash64(id)) AS film_id",
        "if(id % 3 = 1, 1, xxhash64(id)) AS actor_id",
    )
    catalog = FilmCatalog.at(spark, clean_dir)
    plan = final_plan(
        rollup(
            FilmCatalog(
                lambda name: credits_df if name == "film_actors" else catalog.raw(name)
            )
        )
    )
    assert "skew=true" in plan
    assert not any(
        operator in plan
        for operator in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
    )


def test_predicate_pushdown_and_column_pruning(spark, clean_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(certified_films_since(spark, clean_dir))
    assert "EqualTo(rating,PG), GreaterThanOrEqual(release_date,1990-01-01)" in plan
    assert "title" not in final_plan(certificate_means(spark, clean_dir))


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """90,000 skewed credits: one actor accounts for a third and one film for another third."""
    data_dir = write_catalog(tmp_path_factory.mktemp("skewed"), actors=[(1, "A")])
    credits_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, xxhash64(id)) AS film_id",
        "if(id % 3 = 1, 1, xxhash64(id)) AS actor_id",
    )
    credits_df.write.parquet(f"{data_dir}/film_actors.parquet", mode="append")
    credits_df.select("film_id").distinct().write.parquet(
        f"{data_dir}/films.parquet", mode="append"
    )
    return data_dir


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory) -> str:
    """2,000 films, all with the same 50 actors."""
    tables = {
        "films": list(map(film, range(2000))),
        "actors": [(actor, "A") for actor in range(50)],
    }
    credits = [(film_id, actor) for film_id in range(2000) for actor in range(50)]
    return write_catalog(
        tmp_path_factory.mktemp("dense"),
        **tables,
        film_actors=credits,
        film_category=[(1, 1, "War")],
    )


@pytest.mark.parametrize("query", [int_films_actors, billing])
def test_credit_listings_use_skew_join_for_placeholder_actor(
    spark, skewed_dir, configure, query
):
    configure(LARGE_DATA_SETTINGS)
    assert "Join(skew=true) [actor_id" in final_plan(query(spark, skewed_dir))


@pytest.mark.parametrize("mart", [actor_figures, dim_actors])
def test_actor_marts_distribute_skewed_film_key_across_tasks(
    spark, skewed_dir, configure, tmp_path, mart
):
    configure({**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "32"})
    tasks = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: mart(FilmCatalog.at(spark, skewed_dir)).collect(),
    )
    assert max(
        task["Shuffle Read Metrics"]["Local Bytes Read"] for task in tasks
    ) < 0.1 * sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )


@pytest.mark.parametrize("mart", [actor_figures, dim_actors])
def test_actor_marts_shuffle_credits_once(spark, dense_dir, configure, tmp_path, mart):
    configure(LARGE_DATA_SETTINGS)
    tasks = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: mart(FilmCatalog.at(spark, dense_dir)).collect(),
    )
    assert 100_000 <= rows_shuffled(tasks) < 110_000


def test_ratings_mart_scans_films_four_times(spark, dense_dir, configure, tmp_path):
    configure(LARGE_DATA_SETTINGS)
    tasks = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: fct_film_ratings(FilmCatalog.at(spark, dense_dir)).collect(),
    )
    assert rows_read(tasks) // 2000 == 4


@pytest.mark.parametrize(
    "query",
    [
        price_percentiles,
        certificate_price_benchmarks,
        certificate_price_deviations,
        films_above_their_year,
    ],
)
def test_low_cardinality_group_comparisons_do_not_shuffle_films(
    spark, dense_dir, configure, tmp_path, query
):
    configure(LARGE_DATA_SETTINGS)
    assert (
        rows_shuffled(
            collect_task_metrics(
                spark, tmp_path / "log", lambda: query(spark, dense_dir).collect()
            )
        )
        < 10
    )


def test_mart_referential_integrity_checks_avoid_shuffle(spark, clean_dir, configure):
    configure(LARGE_DATA_SETTINGS)
    rules = [rule for rule in ASSERTIONS if isinstance(rule, Relationship)]
    marts = [name for rule in rules for name in (rule.table, rule.parent_table)]
    warehouse = create_warehouse_with_models(spark, clean_dir, models=marts)
    assert [
        "Exchange" in final_plan(rule.violations(warehouse.read)) for rule in rules
    ] == [False, False]
