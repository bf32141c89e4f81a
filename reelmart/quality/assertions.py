"""The 50 data quality assertions run against the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.checks import (
    AcceptedValues,
    Assertion,
    NotNull,
    Relationship,
    Unique,
    assertion_report,
)
from reelmart.plans.models import create_warehouse_with_models
from reelmart.plans.star_schema import MODELS
from reelmart.sources.tables import USERS
from reelmart.sources.warehouse import Warehouse

# Accepted MPAA ratings.
CERTIFICATES = ("G", "PG", "PG-13", "R", "NC-17")


def _not_null_assertions(table: str, *columns: str) -> list[Assertion]:
    return [NotNull(table, column) for column in columns]


def _primary_key_assertions(
    table: str, key: str, *not_null_columns: str
) -> list[Assertion]:
    return [Unique(table, key), *_not_null_assertions(table, key, *not_null_columns)]


ASSERTIONS = (
    *_primary_key_assertions("films", "film_id", "title", "price"),
    *_primary_key_assertions("actors", "actor_id", "actor_name"),
    *_not_null_assertions("film_actors", "film_id", "actor_id"),
    *_primary_key_assertions("film_category", "category_id"),
    *_primary_key_assertions("users", "id"),
    *_primary_key_assertions(
        "stg_films",
        "film_id",
        "title",
        "release_date",
        "price",
        "rating",
        "user_rating",
    ),
    AcceptedValues("stg_films", "rating", CERTIFICATES),
    *_primary_key_assertions("stg_actors", "actor_id", "actor_name"),
    *_not_null_assertions("stg_film_actors", "film_id", "actor_id"),
    *_not_null_assertions(
        "stg_film_category", "category_id", "film_id", "category_name"
    ),
    *_primary_key_assertions(
        "dim_films", "film_id", "title", "release_year", "primary_category"
    ),
    *_primary_key_assertions("dim_actors", "actor_id", "actor_name"),
    *_primary_key_assertions("dim_categories", "category_name"),
    *_primary_key_assertions(
        "fct_film_ratings", "film_id", "overall_rating_rank", "rating_quartile"
    ),
    Relationship("fct_film_ratings", "film_id", "dim_films", "film_id"),
    AcceptedValues("fct_film_ratings", "rating_quartile", (1, 2, 3, 4)),
    *_primary_key_assertions("fct_actors_summary", "actor_id"),
    Relationship("fct_actors_summary", "actor_id", "dim_actors", "actor_id"),
    *_primary_key_assertions("fct_category_summary", "category_name"),
)


def check_warehouse(
    warehouse: Warehouse, assertions: Sequence[Assertion] = ASSERTIONS
) -> DataFrame:
    """Validate the warehouse's published data and return one row per assertion. Nothing is written."""
    return assertion_report(warehouse.spark, warehouse.read, assertions)


def check_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the models under test from the tables in `data_dir` and run all assertions."""
    tested_models = {assertion.table for assertion in ASSERTIONS}.intersection(MODELS)
    warehouse = create_warehouse_with_models(
        spark, data_dir, warehouse_dir, tested_models
    )
    warehouse.link([USERS], data_dir)
    return check_warehouse(warehouse)
