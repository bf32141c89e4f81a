"""The staging layer: five non-materialized views that standardize the raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.joins import join_lookup, hint_hash_join
from reelmart.sources.tables import CATALOG_TABLES

# Views are defined in SQL so that Spark's catalog re-resolves them on every read. `{name}` is a
# placeholder for a raw table or an upstream view.
STAGING_VIEWS = {
    "stg_films": """
        SELECT film_id, title, release_date, CAST(price AS DECIMAL(10, 2)) AS price, rating,
               CAST(user_rating AS DECIMAL(3, 1)) AS user_rating
        FROM {films}""",
    # The last name is the second word, not the final one, and is empty for single-word names.
    "stg_actors": """
        SELECT actor_id, actor_name, substring_index(actor_name, ' ', 1) AS first_name,
               split_part(actor_name, ' ', 2) AS last_name
        FROM {actors}""",
    "stg_film_actors": "SELECT film_id, actor_id FROM {film_actors}",
    # The collation makes upper-casing independent of the executors' locale.
    "stg_film_category": """
        SELECT category_id, film_id, CAST(upper(collate(category_name, 'UNICODE')) AS STRING) AS category_name
        FROM {film_category}""",
}
INTERMEDIATE_VIEWS = {
    "int_films_actors": """
        SELECT film.*, actor.*
        FROM {stg_film_actors} AS credit
        JOIN {stg_films} AS film ON film.film_id = credit.film_id
        JOIN {stg_actors} AS actor ON actor.actor_id = credit.actor_id""",
}


class FilmCatalog:
    """Expose the staging layer as DataFrames, using `read_table` to load raw tables by name."""

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self.raw = cache(read_table)

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> FilmCatalog:
        """Create a catalog backed by the raw Parquet tables in `data_dir`."""
        tables = {table.name: table for table in CATALOG_TABLES}
        return cls(lambda name: tables[name].read(spark, data_dir))

    def limited_to(self, ids: DataFrame) -> FilmCatalog:
        """Return a catalog filtered to the given films or actors. `ids` must contain only the id column."""
        (id_column,) = ids.columns

        def read_filtered(name: str) -> DataFrame:
            raw_df = self.raw(name)
            return (
                join_lookup(raw_df, ids, [id_column], "left_semi")
                if id_column in raw_df.columns
                else raw_df
            )

        return FilmCatalog(read_filtered)

    def _staged(self, name: str) -> DataFrame:
        raw_df = self.raw(name)
        return raw_df.sparkSession.sql(STAGING_VIEWS[f"stg_{name}"], **{name: raw_df})

    @cached_property
    def films(self) -> DataFrame:
        return self._staged("films")

    @cached_property
    def actors(self) -> DataFrame:
        return self._staged("actors")

    @cached_property
    def credits(self) -> DataFrame:
        """The film id and actor id of every credit, including those referencing an unknown film or actor."""
        return self._staged("film_actors")

    @cached_property
    def genre_links(self) -> DataFrame:
        """All film-to-genre links with upper-cased genre names, including duplicate and orphaned links."""
        return self._staged("film_category")

    @cached_property
    def film_genres(self) -> DataFrame:
        """The distinct (film id, genre) pairs."""
        return self.genre_links.select("film_id", "category_name").distinct()

    @cached_property
    def credits_of_known_actors(self) -> DataFrame:
        actor_ids = hint_hash_join(self.actors.select("actor_id"))
        return self.credits.join(actor_ids, "actor_id", "left_semi").select(
            "film_id", "actor_id"
        )

    def known_credits(self, *film_columns: str) -> DataFrame:
        """Return the credits whose film and actor both exist, with the requested film columns."""
        return join_lookup(
            self.credits_of_known_actors,
            hint_hash_join(self.films.select("film_id", *film_columns)),
            ["film_id"],
        )
