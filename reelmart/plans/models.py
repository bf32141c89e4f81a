"""Entry points that build models from a directory of raw tables and return the published result.

Each accepts an optional `warehouse_dir`, which defaults to a new directory under the cluster's shared
directory.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.star_schema import MODELS, build, describe_models, get_model_sources
from reelmart.sources.warehouse import Warehouse


def create_warehouse_with_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    models: Collection[str] = MODELS,
) -> Warehouse:
    """Create a warehouse and build the given models, reading the source tables in `data_dir` in place."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.link(get_model_sources(models), data_dir)
    build(warehouse, models)
    return warehouse


def build_model(
    spark: SparkSession, data_dir: str, name: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one model and read it back."""
    return create_warehouse_with_models(spark, data_dir, warehouse_dir, [name]).read(
        name
    )


def build_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the whole star schema and report each model's size."""
    return describe_models(create_warehouse_with_models(spark, data_dir, warehouse_dir))


def stg_films(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of films with standardized decimal types."""
    return build_model(spark, data_dir, "stg_films", warehouse_dir)


def stg_actors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of actors with first and last names."""
    return build_model(spark, data_dir, "stg_actors", warehouse_dir)


def stg_film_actors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of credits."""
    return build_model(spark, data_dir, "stg_film_actors", warehouse_dir)


def stg_film_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of genre links with upper-cased names."""
    return build_model(spark, data_dir, "stg_film_category", warehouse_dir)


def int_films_actors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the intermediate view of credits joined to film and actor details."""
    return build_model(spark, data_dir, "int_films_actors", warehouse_dir)


def dim_films(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the film dimension."""
    return build_model(spark, data_dir, "dim_films", warehouse_dir)


def dim_actors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the actor dimension."""
    return build_model(spark, data_dir, "dim_actors", warehouse_dir)


def dim_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the genre dimension."""
    return build_model(spark, data_dir, "dim_categories", warehouse_dir)


def fct_film_ratings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the fact table of film ranks, quartiles and peer benchmarks."""
    return build_model(spark, data_dir, "fct_film_ratings", warehouse_dir)


def fct_films(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the wide film fact table."""
    return build_model(spark, data_dir, "fct_films", warehouse_dir)


def fct_actors_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the summary of actor metrics and rankings."""
    return build_model(spark, data_dir, "fct_actors_summary", warehouse_dir)


def fct_category_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the summary of genre metrics and rankings."""
    return build_model(spark, data_dir, "fct_category_summary", warehouse_dir)
