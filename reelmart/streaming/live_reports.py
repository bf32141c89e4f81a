"""Incrementally maintained reports on the change feeds that handle arbitrarily late data.

A watermark would drop late changes, and without one the streaming state would grow unbounded. Instead,
each job writes its micro-batches to a log, recomputes the report rows a batch can affect from that log,
and upserts them into the stored report. Reprocessing a batch is idempotent. Each log is sorted by its
report's lookup key (hour or film) and then by time, so a batch reads only the Parquet pages that cover
its key ranges, even for a frequently updated film.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from reelmart.changes.history import film_states
from reelmart.functions.columns import fill_null
from reelmart.functions.ratings import rating_tier
from reelmart.functions.times import DAY_SECONDS, seconds_between, utc_hour
from reelmart.operators.grouping import (
    prepend_literal_columns,
    get_latest_per_key,
    union_by_name,
)
from reelmart.operators.intervals import count_distinct_in_window
from reelmart.operators.joins import join_lookup
from reelmart.operators.pruning import KeyRanges, build_key_range_filter
from reelmart.operators.windows import SlicedWindow, lead, lag
from reelmart.sources.keyed import KeyedTable
from reelmart.sources.scratch import materialize
from reelmart.sources.store import TableStore, Transaction
from reelmart.sources.tables import CREDIT_CHANGES, FILM_CHANGES, FILMS
from reelmart.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    for_each_micro_batch,
    read_feed,
)

CHANGES_BY_HOUR = KeyedTable("changes_by_hour", ["hour", "change_id"])
STATES_BY_FILM = KeyedTable("states_by_film", ["film_id", "change_id"])
INSERTS_BY_FILM = KeyedTable(
    "inserts_by_film", ["film_id", "second", "feed", "change_id"]
)
FIRST_SCORES = KeyedTable("first_scores", ["film_id"])

HOURLY_VOLUME = KeyedTable("change_volume", ["hour_start", "op"])
TIER_CHANGES = KeyedTable("tier_changes", ["film_id", "change_id"])
NEW_FILM_CREDITS = KeyedTable("new_film_credits", ["change_id"])

# A logged state's `until` is the id of the film's next change, or this sentinel if there is none yet.
NO_NEXT_CHANGE = 2**63 - 1


def stream_change_volume(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Report the change count, distinct film count and maximum capture delay per UTC hour and operation."""
    changes = read_feed(spark, FILM_CHANGES, data_dir, pace).select(
        unix_seconds(utc_hour("changed_at")).alias("hour"),
        "change_id",
        "film_id",
        "op",
        seconds_between("changed_at", "captured_at").alias("delay"),
    )

    def update_hourly_volume(txn: Transaction, batch_df: DataFrame) -> None:
        batch_changes = CHANGES_BY_HOUR.patch(txn, batch_df.distinct())
        hourly_volume = (
            CHANGES_BY_HOUR.read(txn, build_key_range_filter(batch_changes, "hour"))
            .groupBy(timestamp_seconds("hour").alias("hour_start"), "op")
            .agg(
                count("*").alias("change_count"),
                count_distinct("film_id").alias("film_count"),
                F.max("delay").alias("max_delay_seconds"),
            )
        )
        HOURLY_VOLUME.patch(txn, hourly_volume)

    return _maintain_report(
        HOURLY_VOLUME, TableStore(spark, store_dir), changes, pace, update_hourly_volume
    )


def stream_tier_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Report every change that moved a film from one rating tier to another.

    A late change is merged into the film's history in order, so it can insert, update or delete report rows.
    """
    store = TableStore(spark, store_dir)
    initial_ratings = FILMS.read(spark, data_dir).select("film_id", "user_rating")
    store.start_with(
        {FIRST_SCORES.name: lambda: FIRST_SCORES.in_key_order(initial_ratings)}
    )
    changes = read_feed(spark, FILM_CHANGES, data_dir, pace).select(
        "change_id", "film_id", "op", "changed_at", "user_rating"
    )

    def update_tier_changes(txn: Transaction, batch_df: DataFrame) -> None:
        film_ranges = KeyRanges(batch_df, "film_id", order="change_id")
        history = film_states(
            FIRST_SCORES.read(txn, film_ranges.condition()), batch_df, ["user_rating"]
        )
        has_stored_history = STATES_BY_FILM.name in txn.tables
        if has_stored_history:
            history = history.unionByName(
                STATES_BY_FILM.read(txn, film_ranges.condition("until")).drop("until")
            )
        transitions = materialize(
            _with_tier_transitions(materialize(_get_affected_states(history, batch_df)))
        )
        stale_rows = None
        if has_stored_history:
            existing_rows = TIER_CHANGES.read(txn, film_ranges.condition("change_id"))
            stale_rows = existing_rows.join(
                transitions.filter("retraced"), "change_id", "left_semi"
            )
        STATES_BY_FILM.patch(
            txn,
            transitions.filter("change_id IS NOT NULL").select(
                *history.columns, "until"
            ),
        )
        tier_changes = transitions.filter("earlier.tier <> tier").selectExpr(
            "change_id",
            "film_id",
            "changed_at",
            "earlier.tier AS old_tier",
            "tier AS new_tier",
        )
        TIER_CHANGES.patch(txn, tier_changes, deletes=stale_rows)

    return _maintain_report(TIER_CHANGES, store, changes, pace, update_tier_changes)


def stream_new_film_credits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """For each film insert, report the number of actors credited within 24 hours and the first credit time."""
    changes = union_by_name(
        prepend_literal_columns(read_feed(spark, feed, data_dir, pace), feed=feed.name)
        for feed in (FILM_CHANGES, CREDIT_CHANGES)
    )
    inserts = changes.filter("op = 'insert'").selectExpr(
        "feed",
        "change_id",
        "film_id",
        "actor_id",
        "changed_at",
        "unix_seconds(changed_at) AS second",
    )

    def update_new_film_credits(txn: Transaction, batch_df: DataFrame) -> None:
        batch_inserts = INSERTS_BY_FILM.patch(txn, batch_df.distinct())
        range_filter = KeyRanges(
            batch_inserts, "film_id", order=f"second - {DAY_SECONDS}"
        ).condition("second")
        time_bounds = batch_inserts.groupBy("film_id").agg(
            expr("min(changed_at) - INTERVAL 24 HOURS AS since"),
            F.max("changed_at").alias("until"),
        )
        candidates = join_lookup(
            INSERTS_BY_FILM.read(txn, range_filter), time_bounds, ["film_id"]
        )
        candidates = materialize(
            candidates.filter("changed_at BETWEEN since AND until + INTERVAL 24 HOURS")
        )
        new_films = candidates.filter(
            (col("feed") == FILM_CHANGES.name) & expr("changed_at <= until")
        )
        window_starts = new_films.select("change_id", "film_id", "changed_at")
        credits = candidates.filter(col("feed") == CREDIT_CHANGES.name)
        actor_counts = count_distinct_in_window(
            window_starts,
            credits,
            "film_id",
            "changed_at",
            "change_id",
            "actor_id",
            DAY_SECONDS,
        )
        NEW_FILM_CREDITS.patch(
            txn,
            actor_counts.toDF(
                "change_id",
                "film_id",
                "inserted_at",
                "actors_credited",
                "first_credit_at",
            ),
        )

    return _maintain_report(
        NEW_FILM_CREDITS,
        TableStore(spark, store_dir),
        inserts,
        pace,
        update_new_film_credits,
    )


def _maintain_report(
    report: KeyedTable,
    store: TableStore,
    stream: DataFrame,
    trigger: Pace,
    batch_fn: Callable[[Transaction, DataFrame], None],
) -> DataFrame:
    """Update the report by calling `batch_fn` on each micro-batch, and return the report."""
    for_each_micro_batch(stream, store, trigger, batch_fn)
    if report.name not in store.tables:
        with store.update() as txn:
            batch_fn(txn, store.spark.read.schema(stream.schema).parquet())
    return report.read(store)


def _get_affected_states(states: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each film's states from its first change in the batch onward, flagged `retraced`, plus the prior state."""
    min_change_ids = batch_df.groupBy("film_id").agg(
        F.min("change_id").alias("_earliest")
    )
    keyed_states = join_lookup(states, min_change_ids, ["film_id"]).withColumns(
        {
            "_slot": expr("if(change_id >= _earliest, change_id, NULL)"),
            "_order": struct("change_id"),
        }
    )
    return get_latest_per_key(keyed_states, ["film_id", "_slot"], "_order").selectExpr(
        *states.columns, "_slot IS NOT NULL AS retraced"
    )


def _with_tier_transitions(states: DataFrame) -> DataFrame:
    """Add each state's rating `tier`, the previous tier (`earlier`) and the next change id (`until`)."""
    tiered_states = states.withColumn("tier", when(col("present"), rating_tier()))
    film_window = SlicedWindow(states, ["film_id"], ["change_id"])
    transitions = film_window.apply(
        tiered_states, earlier=lag(struct("tier")), until=lead("change_id")
    )
    return transitions.withColumn("until", fill_null("until", NO_NEXT_CHANGE))
