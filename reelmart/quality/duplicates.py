"""Detection of duplicate films, users and actors that primary key assertions cannot catch."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim

from reelmart.functions.text import normalize_for_matching, upper
from reelmart.operators.joins import join_lookup
from reelmart.operators.similarity import find_one_edit_pairs, find_similar_sets
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import ACTORS, FILMS, USERS

# Characters treated as whitespace when normalizing titles and names.
TITLE_WHITESPACE = " \t\r\n"
NAME_WHITESPACE = " \t\N{NO-BREAK SPACE}"
EMAIL_PATTERN = r"\A[^@ ]+@[^@ ]+\z"


def duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films with the same release date and title after normalizing case and whitespace."""
    return find_duplicate_films(FILMS.read(spark, data_dir))


def find_duplicate_films(films_df: DataFrame) -> DataFrame:
    """Return duplicate films, each with its duplicate group's `first_film_id` and `group_size`."""
    normalized_df = films_df.select(
        "film_id",
        normalize_for_matching("title", TITLE_WHITESPACE).alias("match_title"),
        "release_date",
    )
    candidates_df = normalized_df.filter(
        "match_title <> '' AND release_date IS NOT NULL"
    )
    return _find_duplicates_by_key(
        candidates_df, "film_id", ["match_title", "release_date"]
    )


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with the same email, ignoring case and surrounding spaces. Malformed emails are excluded."""
    users_df = USERS.read(spark, data_dir).select(
        "id", upper(trim("email")).alias("match_email")
    )
    return _find_duplicates_by_key(
        users_df.filter(col("match_email").rlike(EMAIL_PATTERN)), "id", ["match_email"]
    )


def actor_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate actor names and name pairs at edit distance 1, after normalizing case and whitespace."""
    name_counts_df = materialize(
        ACTORS.read(spark, data_dir)
        .groupBy(normalize_for_matching("actor_name", NAME_WHITESPACE).alias("name"))
        .agg(count("*").alias("actors"))
        .filter("name <> ''")
    )
    fuzzy_pairs_df = find_one_edit_pairs(name_counts_df, "name").selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "1 AS edit_distance",
        "a.actors AS actors_a",
        "b.actors AS actors_b",
    )
    return fuzzy_pairs_df.union(
        name_counts_df.filter("actors > 1").selectExpr(
            "name", "name", "0", "actors", "actors"
        )
    )


def similar_cast_films(
    spark: SparkSession, data_dir: str, similarity: float = 0.75, min_shared: int = 3
) -> DataFrame:
    """Find all pairs of films with near-identical casts, such as sequels, reissues and duplicates."""
    credits_df = materialize(FilmCatalog.at(spark, data_dir).known_credits().distinct())
    pairs_df = find_similar_sets(
        credits_df,
        "film_id",
        "actor_id",
        Fraction(similarity).limit_denominator(10_000),
        min_shared,
    )
    return pairs_df.toDF("film_a", "film_b", "shared_actors", "similarity")


def _find_duplicates_by_key(
    df: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return rows with duplicate keys, each with its group's minimum ID and row count."""
    groups_df = df.groupBy(*keys).agg(
        F.min(id_column).alias(f"first_{id_column}"), count("*").alias("group_size")
    )
    return join_lookup(df, groups_df.filter("group_size > 1"), keys)
