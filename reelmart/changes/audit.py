"""Replay the change feeds to detect violations of the source's key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    explode,
    expr,
    isnull,
    struct,
    unix_micros,
    when,
)

from reelmart.changes.replicas import CREDIT_REPLICA, FILM_REPLICA, Replica, is_delete
from reelmart.operators.grouping import prepend_literal_columns, union_by_name
from reelmart.operators.joins import join_lookup
from reelmart.operators.windows import SlicedWindow, lead, lag, running_max, running_sum
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import CREDIT_CHANGES, FILM_ACTORS, FILM_CHANGES

FINDINGS = {
    "duplicate_key": "op = 'insert' AND was_present",
    "missing_row": "op <> 'insert' AND was_present IS NOT TRUE",
    "overtaken": "earliness < most_earliness",
}


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay film and credit changes per key in log order, returning one row per change and finding.

    `duplicate_key` is an insert of an existing row, and `missing_row` is an update or delete of a nonexistent row.
    `overtaken` is an out-of-order change, captured after a later change to the same row. `still_credited` is a
    delete of a film that still has credits at that time.
    """
    feed_findings = run_in_parallel(
        spark,
        lambda replica: _replay_changes(spark, data_dir, replica),
        [FILM_REPLICA, CREDIT_REPLICA],
    )
    findings = union_by_name([*feed_findings, _deletes_with_cast_size(spark, data_dir)])
    return findings.select("feed", "change_id", "finding", "film_id", "actor_id", "op")


def _replay_changes(spark: SparkSession, data_dir: str, replica: Replica) -> DataFrame:
    """Audit each key's changes in descending `change_id` order, with its initial snapshot row sorted last."""
    key_columns = list(replica.table.key)
    changes = replica.feed.read(spark, data_dir)
    negated_capture_time = (-unix_micros("captured_at")).alias("earliness")
    change_states = changes.select(
        *key_columns,
        "change_id",
        "op",
        (~is_delete()).alias("present"),
        negated_capture_time,
    ).distinct()
    snapshot_keys = (
        replica.table.read(spark, data_dir)
        .select(*key_columns)
        .join(changes.select(*key_columns).distinct(), key_columns, "left_semi")
    )
    states = materialize(
        union_by_name(
            [change_states, prepend_literal_columns(snapshot_keys, present=True)]
        )
    )
    replayed = SlicedWindow(
        states, key_columns, [isnull("change_id"), bitwise_not("change_id")]
    ).apply(
        states, was_present=lead("present"), most_earliness=running_max("earliness")
    )
    finding_names = array_compact(
        array(*[when(expr(condition), name) for name, condition in FINDINGS.items()])
    )
    findings = replayed.select(
        *key_columns, "change_id", "op", explode(finding_names).alias("finding")
    )
    return prepend_literal_columns(findings, feed=replica.feed.name)


def _deletes_with_cast_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes of films that still have credits, computing cast size as a running sum of +1/-1 deltas."""
    deletes = (
        FILM_CHANGES.read(spark, data_dir)
        .filter(is_delete())
        .select("film_id", "change_id", "op", "changed_at")
    )
    credit_key = list(FILM_ACTORS.key)
    history = union_by_name(
        [
            CREDIT_CHANGES.read(spark, data_dir),
            prepend_literal_columns(FILM_ACTORS.read(spark, data_dir), op="insert"),
        ]
    )
    latest_per_timestamp = materialize(
        join_lookup(
            history, deletes.select("film_id").distinct(), ["film_id"], "left_semi"
        )
        .groupBy(*credit_key, "changed_at")
        .agg(
            F.max(
                struct("change_id", (~is_delete()).cast("long").alias("credits"))
            ).alias("state")
        )
    )
    credit_window = SlicedWindow(latest_per_timestamp, credit_key, ["changed_at"])
    states = credit_window.apply(
        credit_window.sliced(latest_per_timestamp), deciding=running_max("state")
    )
    deltas = credit_window.apply(states, earlier=lag("deciding.credits")).groupBy(
        "film_id", "changed_at"
    )
    deltas = deltas.agg(expr("sum(deciding.credits - nvl(earlier, 0)) AS step"))
    events = materialize(
        union_by_name([deltas, prepend_literal_columns(deletes.distinct(), step=0)])
    )
    with_cast_size = SlicedWindow(
        events, ["film_id"], ["changed_at", "change_id"]
    ).apply(events, cast_size=running_sum("step"))
    deletes_with_credits = with_cast_size.filter(
        "change_id IS NOT NULL AND cast_size > 0"
    ).select("film_id", "change_id", "op")
    return prepend_literal_columns(
        deletes_with_credits, feed=FILM_CHANGES.name, finding="still_credited"
    )
