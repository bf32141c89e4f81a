"""Test that warehouse builds minimize scans and shuffles of wide rows and compress their output."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest

from reelmart.operators.constraints import ConstraintViolation
from reelmart.plans.actor_marts import actor_careers, join_credits_to_films
from reelmart.plans.models import create_warehouse_with_models
from reelmart.plans.staging import FilmCatalog
from reelmart.plans.star_schema import MARTS
from reelmart.sources.warehouse import Layout, Warehouse
from tests.catalogs import film, write_catalog
from tests.comparison import collect_row_counts
from tests.execution import (
    LARGE_DATA_SETTINGS,
    bytes_shuffled,
    rows_read,
    rows_shuffled,
    collect_task_metrics,
)

FILM_AND_ACTOR_MARTS = ["dim_films", "fct_films", "dim_actors", "fct_actors_summary"]


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace({"raw": spark.range(100)})
    warehouse.publish_table(
        "mart",
        spark.range(100).selectExpr("id", "id % 7 AS day"),
        Layout("id", ["day"]),
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_film_marts_shuffle_each_title_once_in_total(spark, tmp_path, configure):
    configure(LARGE_DATA_SETTINGS)
    # Use random, incompressible titles so that they dominate the shuffle size.
    films = [
        film(film_id, title=Random(film_id).randbytes(1000).hex())
        for film_id in range(2000)
    ]
    data_dir = write_catalog(tmp_path / "data", films=films)
    marts = ["dim_films", "fct_films", "fct_film_ratings"]
    task_metrics = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: create_warehouse_with_models(spark, data_dir, models=marts),
    )
    assert bytes_shuffled(task_metrics) < 1.5 * sum(len(row[1]) for row in films)


def test_actor_marts_shuffle_each_credit_twice_in_total(spark, tmp_path, configure):
    configure(LARGE_DATA_SETTINGS)
    credits = [(i % 500, i // 20) for i in range(50_000)]
    data_dir = write_catalog(
        tmp_path / "data",
        films=list(map(film, range(500))),
        actors=[(actor_id, "A") for actor_id in range(2500)],
        film_actors=credits,
        film_category=[(i, i // 2, f"Genre {i % 97}") for i in range(1000)],
    )
    marts = ["dim_actors", "fct_actors_summary"]
    task_metrics = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: create_warehouse_with_models(spark, data_dir, models=marts),
    )
    assert rows_shuffled(task_metrics) < 3 * len(credits)


def test_unskewed_credits_are_shuffled_once(spark, tmp_path, configure, monkeypatch):
    configure(LARGE_DATA_SETTINGS)
    monkeypatch.setattr("reelmart.operators.joins.PROBED_SHARE", 0.0)
    credits_df = spark.range(20_000).selectExpr("id % 100 AS film_id", "id AS actor_id")
    joined_df = join_credits_to_films(credits_df, spark.range(100).toDF("film_id"))
    assert (
        20_000
        <= rows_shuffled(
            collect_task_metrics(spark, tmp_path / "log", joined_df.collect)
        )
        < 21_000
    )


def test_hot_film_and_actor_keys_are_detected_in_one_scan(spark, tmp_path):
    credits = [(i % 50, i // 50) for i in range(5000)]
    catalog = FilmCatalog.at(
        spark, write_catalog(tmp_path / "data", film_actors=credits)
    )
    assert (
        rows_read(
            collect_task_metrics(
                spark, tmp_path / "log", lambda: actor_careers(catalog)
            )
        )
        // len(credits)
        == 1
    )


def test_film_and_actor_marts_scan_film_category_once_and_keep_edge_case_rows(
    spark, tmp_path
):
    film_categories = [(0, 1, None), (1, 1, None), (2, 1, "War"), (3, None, "War")]
    film_categories += [(i, 2, "Drama") for i in range(4, 5000)]
    data_dir = write_catalog(
        tmp_path / "data",
        films=[film(1), film(2), film(3), film(None)],
        actors=[(1, "A"), (2, None), (3, "C"), (None, "D")],
        film_actors=[(1, 1), (1, 2), (2, 2), (2, 2), (3, 3), (None, 1), (1, None)],
        film_category=film_categories,
    )
    warehouse_dir = tmp_path / "warehouse"
    marts = FILM_AND_ACTOR_MARTS
    task_metrics = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: create_warehouse_with_models(spark, data_dir, warehouse_dir, marts),
    )
    assert rows_read(task_metrics) // len(film_categories) == 1
    warehouse = Warehouse(spark, warehouse_dir)
    specialties_df = warehouse.read("dim_actors").select(
        "actor_id", "primary_genre_specialty"
    )
    assert dict(specialties_df.collect()) == {
        1: "GENERAL",
        2: "DRAMA",
        3: "GENERAL",
        None: "GENERAL",
    }
    for name in ("fct_films", "fct_actors_summary"):
        assert collect_row_counts(warehouse.read(name)) == collect_row_counts(
            MARTS[name].build(FilmCatalog.at(spark, data_dir))
        )


def test_duplicate_film_id_fails_only_film_marts(spark, tmp_path):
    data_dir = write_catalog(tmp_path / "data", films=[film(1), film(1)])
    with pytest.raises(ConstraintViolation, match="repeats its key"):
        create_warehouse_with_models(
            spark, data_dir, tmp_path / "warehouse", FILM_AND_ACTOR_MARTS
        )
    assert MARTS.keys() & Warehouse(spark, tmp_path / "warehouse").store.tables == {
        "dim_actors",
        "fct_actors_summary",
    }


def test_actor_marts_build_when_film_bucketing_fails(
    spark, empty_dir, tmp_path, monkeypatch
):
    original_in_buckets = Warehouse.in_buckets

    def fail_for_films(warehouse, df, key, *args):
        if key == "film_id":
            raise OSError("planted")
        return original_in_buckets(warehouse, df, key, *args)

    monkeypatch.setattr(Warehouse, "in_buckets", fail_for_films)
    with pytest.raises(OSError, match="planted"):
        create_warehouse_with_models(spark, empty_dir, tmp_path, FILM_AND_ACTOR_MARTS)
    assert MARTS.keys() & Warehouse(spark, tmp_path).store.tables == {
        "dim_actors",
        "fct_actors_summary",
    }
