from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from reelmart.operators.constraints import ConstraintViolation
from reelmart.plans.lookups import (
    category_films_since,
    film_lookup,
    filter_category_films_since,
    lookup_stored_film,
)
from reelmart.plans.models import create_warehouse_with_models
from reelmart.plans.star_schema import MARTS, VIEWS, build
from reelmart.reports.listings import films_best_first
from reelmart.sources.tables import FILMS
from reelmart.sources.warehouse import Layout, Warehouse
from tests.catalogs import clean_catalog, write_catalog
from tests.execution import LARGE_DATA_SETTINGS, final_plan, rows_scanned


@pytest.fixture(scope="module")
def warehouse(spark, clean_dir, tmp_path_factory) -> Warehouse:
    return create_warehouse_with_models(
        spark, clean_dir, tmp_path_factory.mktemp("warehouse") / "it's here"
    )


def column(warehouse: Warehouse, mart: str, column_name: str) -> list:
    return [
        row[column_name]
        for row in warehouse.read(mart).orderBy(MARTS[mart].layout.key).collect()
    ]


def parse_decimals(text: str) -> list[Decimal]:
    return list(map(Decimal, text.split()))


@pytest.mark.parametrize(
    ("mart", "name", "expected"),
    [
        (
            "dim_films",
            "all_categories",
            ["DRAMA, DRAMA", "DRAMA, WAR", "WAR", "DRAMA", "N/A"],
        ),
        (
            "dim_films",
            "cast_roster",
            ["Ada de Vries, Bo Lund, Bo Lund", "Ada de Vries", "N/A", "Bo Lund", "N/A"],
        ),
        (
            "dim_films",
            "primary_category",
            ["DRAMA", "DRAMA", "WAR", "DRAMA", "UNSPECIFIED"],
        ),
        (
            "fct_films",
            "cast_list",
            ["Ada de Vries, Bo Lund", "Ada de Vries", None, "Bo Lund", None],
        ),
        ("fct_films", "total_actors", [3, 1, 0, 1, 0]),
        ("fct_films", "cohort_year_rank", [1, 2, 1, 1, 1]),
        ("fct_film_ratings", "overall_rating_rank", [1, 2, 2, 4, 3]),
        ("fct_film_ratings", "rating_quartile", [1, 1, 2, 4, 3]),
        (
            "fct_film_ratings",
            "rating_vs_category_benchmark",
            parse_decimals("0.70 0.20 0 -0.90 0"),
        ),
        ("fct_film_ratings", "mpaa_tier_avg_price", parse_decimals("7.51 7.51 4 3 4")),
        ("dim_actors", "last_name", ["de", "Lund", "Lund", ""]),
        ("dim_actors", "career_span_years", [1, 0, 14, 0]),
        (
            "dim_actors",
            "primary_genre_specialty",
            ["DRAMA", "DRAMA", "DRAMA", "GENERAL"],
        ),
        ("fct_actors_summary", "actor_productivity_rank", [1, 3, 2, 4]),
        (
            "fct_actors_summary",
            "rating_percentile",
            parse_decimals("33.33 66.67 0 100"),
        ),
        ("fct_actors_summary", "market_avg_actor_rating", parse_decimals("4.15") * 4),
        ("dim_categories", "catalog_share_percentage", parse_decimals("60 40")),
        ("fct_category_summary", "avg_user_rating", parse_decimals("3.98 4")),
    ],
)
def test_mart_columns_match_hand_computed_values(warehouse, mart, name, expected):
    assert column(warehouse, mart, name) == expected


def test_reopened_warehouse_registers_models_and_joins_marts_without_shuffle(
    spark, warehouse, configure
):
    configure(LARGE_DATA_SETTINGS)
    reopened = Warehouse(spark, warehouse.store.root, database="reopened")
    assert spark.sql("SELECT * FROM reopened.int_films_actors").count() == 5
    assert not set(VIEWS) & set(reopened.store.tables)
    joined_df = reopened.read("dim_films").join(
        reopened.read("fct_film_ratings"), "film_id"
    )
    assert joined_df.count() == 5
    assert "Exchange" not in final_plan(joined_df)


def test_raw_changes_update_views_immediately_and_marts_on_rebuild(
    spark, clean_dir, tmp_path
):
    warehouse = create_warehouse_with_models(
        spark, clean_dir, tmp_path, ["int_films_actors", "dim_films"]
    )
    warehouse.replace({"films": FILMS.read(spark, clean_dir).filter("film_id > 1")})
    assert [
        warehouse.read(name).count()
        for name in ("stg_films", "int_films_actors", "dim_films")
    ] == [4, 2, 5]
    build(warehouse, ["dim_films"])
    assert warehouse.read("dim_films").count() == 4


def test_previous_version_is_retained_for_open_readers_until_next_rebuild(
    spark, clean_dir, tmp_path
):
    warehouse = create_warehouse_with_models(spark, clean_dir, tmp_path, ["dim_films"])
    original_df, (original_dir,) = (
        warehouse.read("dim_films"),
        (tmp_path / "dim_films").iterdir(),
    )
    build(warehouse, ["dim_films"])
    assert len(original_df.collect()) == 5
    build(warehouse, ["dim_films"])
    assert (
        not original_dir.exists() and len(list((tmp_path / "dim_films").iterdir())) == 2
    )


def test_mart_with_duplicate_keys_is_not_published(spark, clean_dir, tmp_path):
    warehouse = create_warehouse_with_models(spark, clean_dir, tmp_path, ["dim_films"])
    films_df = FILMS.read(spark, clean_dir)
    warehouse.replace({"films": films_df.union(films_df)})
    with pytest.raises(
        ConstraintViolation, match="dim_films repeats its key.*'film_id': 1, 'count': 2"
    ):
        build(warehouse, ["dim_films"])
    assert column(Warehouse(spark, tmp_path), "dim_films", "film_id") == [1, 2, 3, 4, 5]


def test_duplicate_credits_are_counted_once(spark, tmp_path):
    tables = clean_catalog()
    data_dir = write_catalog(
        tmp_path, **{**tables, "film_actors": [*tables["film_actors"], (1, 1)]}
    )
    warehouse = create_warehouse_with_models(
        spark, data_dir, models=["dim_films", "dim_actors"]
    )
    assert column(warehouse, "dim_films", "total_cast_members") == [3, 1, 0, 1, 0]
    assert column(warehouse, "dim_actors", "total_films_credited") == [2, 1, 2, 0]


def test_build_rejects_unknown_model(warehouse):
    with pytest.raises(ValueError, match="dim_flims"):
        build(warehouse, ["dim_flims"])


def test_lookups_use_data_skipping(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    row_count = 200_000
    films_df = spark.range(row_count).selectExpr(
        "id", "concat(' Noir/', pmod(hash(id), 20)) AS genre", "1900 + id % 100 AS year"
    )
    warehouse.publish_table(
        "films", films_df, Layout("id", ["genre", "year"]), buckets=8
    )
    for condition in ("genre = ' Noir/3' AND year >= 1990", "id = 77"):
        filtered_df = warehouse.read("films").filter(condition)
        assert filtered_df.count() == films_df.filter(condition).count()
        assert rows_scanned(filtered_df) < row_count / 6


def test_mart_lookups_match_raw_table_lookups(spark, clean_dir, warehouse):
    title = "Harbor Lights"
    filter_args = ("DRAMA", 1990)
    assert (
        lookup_stored_film(warehouse, title).collect()
        == film_lookup(spark, clean_dir, title).collect()
    )
    mart_rows = filter_category_films_since(
        warehouse.read("fct_film_ratings"), *filter_args
    ).collect()
    assert [row.film_id for row in mart_rows] == [1, 2]
    assert mart_rows == category_films_since(spark, clean_dir, *filter_args).collect()


def test_title_lookup_prevents_sql_injection(spark, clean_dir):
    assert film_lookup(spark, clean_dir, "Night's End").collect() == [
        (
            2,
            "Night's End",
            date(2000, 1, 1),
            Decimal("5.01"),
            "PG",
            Decimal("4.0"),
            "Good",
            "Ada de Vries",
        )
    ]
    assert film_lookup(spark, clean_dir, "%' OR '1' = '1").count() == 0


@pytest.mark.parametrize(
    "query",
    [films_best_first, lambda *args: category_films_since(*args, "UNSPECIFIED", 1900)],
)
def test_sorts_by_rating_descending_with_nulls_first(spark, awkward_dir, query):
    ratings = [row.user_rating for row in query(spark, awkward_dir).collect()]
    assert len(set(ratings)) > 3
    assert ratings == sorted(
        ratings, key=lambda rating: 99 if rating is None else rating, reverse=True
    )
