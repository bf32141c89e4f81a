"""Extract film features in long format, with one row per feature instead of one wide vector.

Actors and title words have unbounded cardinality, so model parameters are tables that Spark joins, and no
vocabulary is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    lit,
    regexp_extract_all,
)

from reelmart.functions.text import upper
from reelmart.functions.times import decade
from reelmart.operators.grouping import union_by_name
from reelmart.plans.staging import FilmCatalog

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a film is in the holdout set, which is excluded from training and used for evaluation."""
    return col("film_id") % HOLDOUT_MODULUS == 0


def extract_film_features(catalog: FilmCatalog, kinds: Sequence[str]) -> DataFrame:
    """Return one row per `film_id` and `trait` (a 64-bit feature hash). `kind` is an index into `kinds`."""
    words = array_distinct(regexp_extract_all(upper("title"), lit(r"[\p{L}\p{N}]+"), 0))
    sources = {
        "actor": (catalog.credits, col("actor_id")),
        "genre": (catalog.film_genres, col("category_name")),
        "title_word": (catalog.films, explode(words)),
        "certificate": (catalog.films, col("rating")),
        "decade": (catalog.films, decade("release_date")),
        "price_band": (catalog.films, floor("price")),
    }

    def hash_features(kind_index: int, kind: str) -> DataFrame:
        df, value_col = sources[kind]
        values = df.select("film_id", value_col.alias("value"))
        return values.selectExpr(
            "film_id",
            f"{kind_index} AS kind",
            f"xxhash64({kind_index}, value) AS trait",
        )

    return union_by_name(
        hash_features(kind_index, kind) for kind_index, kind in enumerate(kinds)
    )
