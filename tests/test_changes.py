"""Test that incremental runs over a growing change feed produce the same result as a single full run."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest

from reelmart.changes.incremental import (
    DIM_FILMS,
    incremental_actors_summary,
    incremental_dim_films,
)
from reelmart.changes.nightly import refresh_from_feeds
from reelmart.changes.replicas import (
    FILM_REPLICA,
    merge_credit_changes,
    merge_film_changes,
)
from reelmart.cli import main
from reelmart.definitions import get_sql_by_name, get_query_sql
from reelmart.jobs.refresh import full_refresh
from reelmart.plans.star_schema import MARTS
from reelmart.sources.store import TableStore
from reelmart.sources.warehouse import Warehouse
from tests.catalogs import (
    FEED_START,
    TABLES,
    clean_catalog,
    film,
    film_change,
    write_catalog,
    write_rows,
)
from tests.comparison import assert_matches_sql, collect_row_counts

FEEDS = ("film_changes", "credit_changes")


def assign_micro_batch(feed: str, row: tuple) -> int:
    """Assign capture days 0-4 to batch 0, days 15+ to batch 1, and days 5-14 to batch 2 (out of order)."""
    day = (row[TABLES[feed].columns.index("captured_at")] - FEED_START) // timedelta(
        days=1
    )
    return 0 if day < 5 else 1 if day >= 15 else 2


@pytest.mark.parametrize("job", [merge_film_changes, incremental_dim_films])
def test_no_data_loss_when_feed_files_are_appended_or_overwritten(spark, tmp_path, job):
    data_dir = write_catalog(tmp_path / "data")
    for day, part in enumerate([1, 2, 2]):
        write_rows(
            data_dir, "film_changes", [film_change(day * 24 * 60, day, "4.0")], part
        )
        merged_df = job(spark, data_dir, tmp_path / "store")
    assert sorted(row.film_id for row in merged_df.collect()) == [0, 1, 2]


def test_refresh_from_feeds_recovers_after_failed_build(spark, tmp_path, monkeypatch):
    changes = [film_change(1, 2, None, "delete"), film_change(2, 6, "4.0", "insert")]
    data_dir = write_catalog(tmp_path / "data", **clean_catalog(), film_changes=changes)
    warehouse_dir = str(tmp_path / "house")
    full_refresh(spark, data_dir, warehouse_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish_table", Mock(side_effect=InterruptedError))
        refresh_from_feeds(spark, data_dir, warehouse_dir)
    assert (
        Warehouse(spark, warehouse_dir).read("dim_films").filter("film_id = 2").count()
        == 1
    )

    write_rows(
        data_dir,
        "credit_changes",
        [(1, 4, 4, "insert", FEED_START, FEED_START)],
        part=1,
    )
    assert set(
        collect_row_counts(refresh_from_feeds(spark, data_dir, warehouse_dir))
    ) >= {
        ("dim_films", 5, 1, 1, 1, 0),
        ("dim_actors", 4, 0, 0, 2, 0),
        ("dim_categories", 2, 0, 0, 0, 0),
    }
    merge_ctes = f"WITH f AS ({get_query_sql(merge_film_changes)}), c AS ({get_query_sql(merge_credit_changes)})"
    warehouse = Warehouse(spark, warehouse_dir)
    for name in MARTS:
        full_refresh_sql = f"{merge_ctes} FROM (WITH films AS (FROM f), film_actors AS (FROM c) FROM ({get_sql_by_name(name)}))"
        assert_matches_sql(warehouse.read(name), full_refresh_sql, data_dir)

    write_rows(data_dir, "film_changes", changes, part=1)
    assert (
        main(["follow", "--feeds", data_dir, "--warehouse", warehouse_dir], spark) == 0
    )
    assert all(
        TableStore(spark, warehouse_dir).tables[name] == warehouse.store.tables[name]
        for name in MARTS
    )


def test_late_change_does_not_overwrite_newer_row_or_undo_delete(spark, tmp_path):
    changes = [
        film_change(5, 1, "4.0"),
        film_change(6, 2, None, "delete"),
        *[film_change(n, n, "1.0", late_days=20) for n in (1, 2)],
    ]
    data_dir = write_catalog(
        tmp_path, films=[film(1), film(2), film(3)], film_changes=changes
    )
    merged_df = merge_film_changes(spark, data_dir).select(
        "film_id", "user_rating", "last_change_id"
    )
    assert set(collect_row_counts(merged_df)) == {
        (1, Decimal("4.0"), 5),
        (3, Decimal("3.0"), None),
    }


def test_failed_merge_leaves_table_and_checkpoint_unchanged(spark, tmp_path):
    data_dir = write_catalog(
        tmp_path / "data", films=[film(1)], film_changes=[film_change(1, 1, "2.0")]
    )
    committed_rows = collect_row_counts(
        merge_film_changes(spark, data_dir, tmp_path / "store")
    )
    write_rows(data_dir, "film_changes", [film_change(2, 1, "5.0")], part=1)
    with pytest.raises(InterruptedError), TableStore(
        spark, tmp_path / "store"
    ).update() as transaction:
        FILM_REPLICA.catch_up(transaction, data_dir)
        raise InterruptedError
    assert (
        collect_row_counts(FILM_REPLICA.read(TableStore(spark, tmp_path / "store")))
        == committed_rows
    )
    assert (
        merge_film_changes(spark, data_dir, tmp_path / "store").first().last_change_id
        == 2
    )


def test_incremental_build_rewrites_only_affected_films(spark, tmp_path):
    credit_change = (1, 4, 4, "insert", FEED_START, FEED_START)
    data_dir = write_catalog(
        tmp_path / "data",
        **clean_catalog(),
        film_changes=[film_change(1, 2, None, "delete")],
        credit_changes=[credit_change],
    )
    incremental_dim_films(spark, data_dir, tmp_path / "store")
    patch_df = (
        TableStore(spark, tmp_path / "store")
        .tables[DIM_FILMS.name]
        .read(spark, ["patch-1"])
    )
    assert sorted(patch_df.select("film_id", "cast_roster").collect()) == [
        (2, None),
        (4, "Bo Lund, Solo"),
    ]
