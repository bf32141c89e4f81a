from __future__ import annotations

from datetime import date
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelmart.jobs.archive import ARCHIVE, archive_nights, expire_nights
from reelmart.session import run_in_parallel
from reelmart.sources.files import FileSystem
from reelmart.sources.keyed import KeyedTable
from reelmart.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
    checkpoint_iteration,
)
from reelmart.sources.store import FULL_TABLE_PART, TableStore
from reelmart.sources.tables import FILM_SNAPSHOTS
from tests.comparison import collect_row_counts


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_update_commits_writes_atomically(spark, tmp_path):
    with TableStore(spark, tmp_path).update() as update:
        update.replace("one", spark.range(1))
        update.append("two", spark.range(2))
        update.notes["progress"] = 5
        assert TableStore(spark, tmp_path).tables == {}
    reopened = TableStore(spark, tmp_path)
    assert (ids(reopened.read("one")), ids(reopened.read("two")), reopened.notes) == (
        [0],
        [0, 1],
        {"progress": 5},
    )


def test_failed_update_rolls_back(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.start_with({"numbers": lambda: spark.range(3)})
    with pytest.raises(Exception, match="planted"), store.update() as update:
        update.replace("numbers", spark.range(9))
        update.replace(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('planted')) AS id"),
        )
    assert ids(TableStore(spark, tmp_path).read("numbers")) == [0, 1, 2]
    assert len({file.parent for file in tmp_path.glob("numbers/*/*.parquet")}) == 1


def test_finds_latest_commit_regardless_of_commit_count(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for number in range(20):
        store.note("number", number)
        assert TableStore(spark, tmp_path).notes == {"number": number}


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    stale_writer = TableStore(spark, tmp_path)
    first_writer.note("writer", "first")
    with pytest.raises(FileExistsError):
        stale_writer.note("writer", "second")


def test_cleanup_deletes_own_superseded_dirs_and_only_lists_those_from_other_runs(
    spark, tmp_path
):
    TableStore(spark, tmp_path).start_with({"numbers": lambda: spark.range(1)})
    (previous_run_dir,) = (tmp_path / "numbers").iterdir()
    store = TableStore(spark, tmp_path)
    for row_count in (2, 3):
        with store.update() as update:
            update.replace("numbers", spark.range(row_count))
    store.tidy()
    assert len(list((tmp_path / "numbers").iterdir())) == 2
    assert store.unused_folders() == [f"file:{previous_run_dir}"]
    with pytest.raises(PermissionError):
        FileSystem(spark).discard(str(previous_run_dir))


@pytest.mark.parametrize(("rewrite_share", "full_writes"), [(0.2, 2), (100, 1)])
def test_patch_applies_upserts_and_deletes_across_compaction(
    spark, tmp_path, rewrite_share, full_writes
):
    store = TableStore(spark, tmp_path)
    table = KeyedTable("numbers", ["id"], 2, rewrite_share)
    expected, full_table_parts = {}, set()
    id_ranges = [
        ((0, 6), (0, 0)),
        ((5, 8), (1, 6)),
        ((2, 3), (7, 9)),
        ((7, 8), (0, 1)),
        ((0, 1), (2, 3)),
    ]
    for step, (upserts, deletes) in enumerate(id_ranges):
        with store.update() as update:
            table.patch(
                update,
                spark.range(*upserts).selectExpr("id", f"{step} AS step"),
                spark.range(*deletes),
            )
        expected = {
            key: value for key, value in expected.items() if key not in range(*deletes)
        }
        expected.update(dict.fromkeys(range(*upserts), step))
        assert sorted(table.read(store).collect()) == sorted(expected.items())
        assert len(store.tables["numbers"].parts) <= 3
        full_table_parts.add(store.tables["numbers"].parts[FULL_TABLE_PART])
    assert len(full_table_parts) == full_writes


def test_archive_overwrites_only_target_partition_and_expires_old_partitions(
    spark, awkward_dir, tmp_path
):
    store = TableStore(spark, tmp_path)
    snapshots_df = FILM_SNAPSHOTS.read(spark, awkward_dir)
    latest_date = date(2025, 3, 9)
    archive_nights(store, snapshots_df)
    partitions = dict(store.tables[ARCHIVE.name].parts)
    retry_df = snapshots_df.filter(f"snapshot_date = '{latest_date}' AND film_id > 50")
    archive_nights(store, retry_df)
    assert [
        key for key, _ in partitions.items() - store.tables[ARCHIVE.name].parts.items()
    ] == [str(latest_date)]
    assert collect_row_counts(
        ARCHIVE.read_date(store, latest_date)
    ) == collect_row_counts(retry_df.distinct())

    expire_nights(store, keep=2)
    assert ARCHIVE.dates(store) == [date(2025, 3, 5), latest_date]
    assert sorted(path.name for path in tmp_path.glob("*/*/date=*")) == [
        "date=2025-03-05",
        "date=2025-03-09",
    ]


def test_expiry_reports_partitions_written_by_previous_runs(
    spark, awkward_dir, tmp_path
):
    archive_nights(TableStore(spark, tmp_path), FILM_SNAPSHOTS.read(spark, awkward_dir))
    expired_paths = expire_nights(TableStore(spark, tmp_path), keep=3)
    assert [path.rpartition("/")[2] for path in expired_paths] == [
        "date=2025-03-01",
        "date=2025-03-02",
    ]


def test_checkpoint_iteration_deletes_previous_checkpoint_and_preserves_input(
    spark, awkward_dir
):
    input_df = FILM_SNAPSHOTS.read(spark, awkward_dir)
    first_checkpoint_df = checkpoint_iteration(input_df, input_df)
    second_checkpoint_df = checkpoint_iteration(
        first_checkpoint_df, first_checkpoint_df
    )
    assert not any(map(FileSystem(spark).exists, first_checkpoint_df.inputFiles()))
    assert collect_row_counts(second_checkpoint_df) == collect_row_counts(input_df)


def test_materialize_writes_to_configured_shared_folder(spark):
    df = materialize(spark.range(3))
    assert ids(df) == [0, 1, 2]
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, get_shared_folder(spark))
    assert all(
        urlparse(file).path.startswith(urlparse(configured_dir).path)
        for file in df.inputFiles()
    )


def test_scratch_scope_deletes_only_data_materialized_by_its_threads(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, materialize, [spark.range(2)])
        assert ids(scoped_df) == [0, 1]
    assert not any(map(FileSystem(spark).exists, scoped_df.inputFiles()))
    assert ids(unscoped_df) == [0]


def test_rejects_missing_table_path_or_invalid_table_name(spark, tmp_path):
    with TableStore(spark, tmp_path).update() as update:
        with pytest.raises(FileNotFoundError):
            update.link("films", "id bigint", str(tmp_path / "absent"))
        with pytest.raises(ValueError, match="table name"):
            update.replace("../films", spark.range(1))
    assert list(tmp_path.iterdir()) == []


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
