"""Catalog history: SCD Type 2 film versions, point-in-time lookups, daily totals and nightly snapshot diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelmart.changes.replicas import is_delete
from reelmart.functions.columns import fill_null
from reelmart.functions.numbers import MEAN_RATING, PRICE, safe_divide
from reelmart.functions.text import join_matching_names
from reelmart.functions.times import utc_day
from reelmart.operators.grouping import union_by_name
from reelmart.operators.snapshots import diff_consecutive_snapshots
from reelmart.operators.windows import (
    SlicedWindow,
    lead,
    lag,
    running_max,
    running_sum,
    cumulative_frame,
)
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.store import TableStore
from reelmart.sources.tables import (
    CREDIT_CHANGES,
    FILM_ATTRIBUTES,
    FILM_CHANGES,
    FILM_SNAPSHOTS,
    FILMS,
)


def film_states(
    films: DataFrame, changes: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return every state of each film: its initial row in `films`, plus one row per change.

    The initial row has a null `change_id` and `changed_at`, so it sorts before the changes. After a
    delete, `present` is false and the attributes are null.
    """
    is_present = ~is_delete()
    attribute_columns = [when(is_present, col(name)).alias(name) for name in attributes]
    return union_by_name(
        [
            changes.select(
                "film_id",
                "change_id",
                "changed_at",
                is_present.alias("present"),
                *attribute_columns,
            ),
            films.select("film_id", lit(True).alias("present"), *attributes),
        ]
    )


def film_versions(films: DataFrame, changes: DataFrame) -> DataFrame:
    """Collapse each film's consecutive identical states into SCD Type 2 rows with validity intervals."""
    film_window = SlicedWindow(changes, ["film_id"], ["change_id"])
    state = struct("present", *FILM_ATTRIBUTES)
    states = film_window.sliced(film_states(films, changes.distinct(), FILM_ATTRIBUTES))
    with_previous_state = film_window.apply(states, earlier=lag(state))
    transitions = with_previous_state.filter(~state.eqNullSafe(col("earlier"))).drop(
        "earlier"
    )
    versions = film_window.apply(
        transitions,
        version_no=running_sum(col("present").cast("long")),
        valid_to=lead("changed_at"),
    )
    return versions.filter("present").selectExpr(
        "film_id",
        "version_no",
        *FILM_ATTRIBUTES,
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def film_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and store the SCD Type 2 film dimension."""
    with TableStore(spark, store_dir).update() as update:
        return update.replace(
            "film_history",
            film_versions(
                FILMS.read(spark, data_dir), FILM_CHANGES.read(spark, data_dir)
            ),
        )


def credit_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each credit change to the state of its film at that time (an as-of join).

    Both feeds are unioned and sorted per film, and the latest film state is forward-filled. The cost for
    a frequently changed film is therefore the sum of its film and credit changes, not their product.
    """
    attributes = ["title", "price", "user_rating"]
    states = film_states(
        FILMS.read(spark, data_dir), FILM_CHANGES.read(spark, data_dir), attributes
    ).select(
        "film_id",
        "changed_at",
        "change_id",
        struct("change_id", "present", *attributes).alias("state"),
    )
    credit_changes = CREDIT_CHANGES.read(spark, data_dir).drop("captured_at")
    events = union_by_name([credit_changes, states])
    film_window = SlicedWindow(
        events, ["film_id"], ["changed_at", isnotnull("actor_id"), "change_id"]
    )
    enriched_changes = film_window.apply(
        events.distinct(), film=running_max("state")
    ).filter("actor_id IS NOT NULL")
    return enriched_changes.select(
        *credit_changes.columns,
        col("film.change_id").alias("film_change_id"),
        fill_null("film.present", False).alias("film_present"),
        *[f"film.{name}" for name in attributes],
    )


def category_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's end-of-day film count, mean price and mean rating for every day with film changes.

    To avoid duplicating films per day, each day's changes are converted to deltas per genre and
    accumulated into running totals.
    """
    catalog = FilmCatalog.at(spark, data_dir)
    changes = FILM_CHANGES.read(spark, data_dir)
    film_deltas = _daily_deltas(
        film_states(catalog.raw(FILMS.name), changes, ["price", "user_rating"])
    )
    weighted_measures = ["priced", "price_cents", "rated", "rating_tenths"]
    link_counts = catalog.genre_links.groupBy("film_id", "category_name").agg(
        count("*").alias("links")
    )
    category_deltas = (
        film_deltas.join(link_counts, "film_id")
        .groupBy("category_name", "day")
        .agg(
            F.sum("films").alias("films"),
            *[
                F.sum(col(name) * col("links")).alias(name)
                for name in weighted_measures
            ],
        )
    )
    category_window = Window.partitionBy("category_name").orderBy("day")
    running_totals = category_deltas.withColumns(
        {
            **{
                name: F.sum(name).over(cumulative_frame(category_window))
                for name in ["films", *weighted_measures]
            },
            "next_day": F.lead("day").over(category_window),
            "feed_days": changes.agg(collect_set(utc_day("changed_at"))).scalar(),
        }
    )
    return (
        running_totals.filter("films > 0")
        .withColumn("as_of_date", explode("feed_days"))
        .filter(
            "(day IS NULL OR day <= as_of_date) AND (next_day IS NULL OR as_of_date < next_day)"
        )
        .select(
            "as_of_date",
            "category_name",
            col("films").alias("total_films"),
            safe_divide("price_cents", col("priced") * 100, PRICE).alias("avg_price"),
            safe_divide("rating_tenths", col("rated") * 10, MEAN_RATING).alias(
                "avg_user_rating"
            ),
        )
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films added, removed or changed between consecutive nightly snapshots."""
    differences = diff_consecutive_snapshots(
        FILM_SNAPSHOTS.read(spark, data_dir).distinct(), "snapshot_date", ["film_id"]
    )
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    changed_columns = join_matching_names(
        {name: expr(f"NOT before.{name} <=> after.{name}") for name in FILM_ATTRIBUTES}
    )
    return differences.select(
        "snapshot_date",
        "film_id",
        "previous_date",
        change_type.alias("change_type"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def _daily_deltas(states: DataFrame) -> DataFrame:
    """Compute the daily change in each film's contribution to the totals. A null day is the initial snapshot."""
    film_window = Window.partitionBy("film_id").orderBy("day")
    end_of_day_states = (
        states.groupBy("film_id", utc_day("changed_at").alias("day"))
        .agg(
            F.max(struct("change_id", "present", "price", "user_rating")).alias("state")
        )
        .withColumn("state", F.max("state").over(cumulative_frame(film_window)))
    )
    measures = {
        "films": "state.present",
        "priced": "state.price IS NOT NULL",
        "price_cents": "coalesce(state.price * 100, 0)",
        "rated": "state.user_rating IS NOT NULL",
        "rating_tenths": "coalesce(state.user_rating * 10, 0)",
    }
    contributions = end_of_day_states.withColumns(
        {name: expr(expression).cast("long") for name, expression in measures.items()}
    )
    return contributions.select(
        "film_id",
        "day",
        *[
            (col(name) - F.lag(name, 1, 0).over(film_window)).alias(name)
            for name in measures
        ],
    )
