"""Streaming results must match their definition regardless of input batching, replays or interruptions."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest
from reelmart.operators.pruning import KeyRanges
from reelmart.sources.tables import FILM_ATTRIBUTES, FILM_INTAKE, FILMS
from reelmart.streaming.landing import stream_change_landing, stream_intake_quarantine
from reelmart.streaming.live_reports import (
    stream_change_volume,
    stream_new_film_credits,
    stream_tier_changes,
)
from reelmart.streaming.live_tables import stream_category_summary, stream_film_upsert
from tests.catalogs import FEED_START, film, film_change, write_catalog, write_rows
from tests.comparison import collect_row_counts
from tests.execution import rows_read, collect_task_metrics

FEEDS = ("film_changes", "credit_changes", "film_intake")
STORE_JOBS = [
    stream_film_upsert,
    stream_category_summary,
    stream_change_volume,
    stream_tier_changes,
    stream_new_film_credits,
]


@pytest.mark.parametrize(
    "job", [*STORE_JOBS, stream_change_landing, stream_intake_quarantine]
)
def test_feed_without_files_returns_empty_result(spark, tmp_path, job):
    for table_name in ("films", "film_category"):
        write_rows(tmp_path, table_name, [])
    for feed in FEEDS:
        (tmp_path / f"{feed}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == 0


def test_late_arriving_change_retracts_reported_tier_change(spark, tmp_path):
    data_dir = write_catalog(
        tmp_path / "data",
        films=[film(1, "3.0")],
        film_changes=[film_change(9, 1, "4.0")],
    )

    def collect_tier_changes() -> list[tuple]:
        report_df = stream_tier_changes(spark, data_dir, tmp_path / "store")
        return report_df.select("change_id", "old_tier", "new_tier").collect()

    assert collect_tier_changes() == [(9, "Average", "Good")]
    write_rows(
        data_dir, "film_changes", [film_change(4, 1, "4.2", late_days=30)], part=1
    )
    assert collect_tier_changes() == [(4, "Average", "Good")]


def test_landing_ignores_uncommitted_files_from_interrupted_write(spark, tmp_path):
    data_dir = write_catalog(tmp_path / "data", film_changes=[film_change(1, 1, "4.0")])
    stream_change_landing(spark, data_dir, tmp_path / "store")
    (committed_file,) = tmp_path.glob(
        "store/change_log/change_date=2025-03-10/*.parquet"
    )
    uncommitted_dir = (
        tmp_path
        / "store/change_log/_temporary/0/task_1_0001_m_000000"
        / committed_file.parent.name
    )
    uncommitted_dir.mkdir(parents=True)
    shutil.copy(committed_file, uncommitted_dir / "part-leftover.parquet")
    write_rows(data_dir, "film_changes", [film_change(2000, 1, "4.0")], part=1)
    changes = stream_change_landing(spark, data_dir, tmp_path / "store").collect()
    assert sorted(row.change_id for row in changes) == [1, 2000]


def test_intake_casts_accepted_rows_and_preserves_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    stream_intake_quarantine(spark, awkward_dir, tmp_path)
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert (
        accepted_df.select(FILM_ATTRIBUTES).dtypes
        == FILMS.read(spark, awkward_dir).select(FILM_ATTRIBUTES).dtypes
    )
    assert collect_row_counts(
        quarantine_df.drop("faulty_columns")
    ) < collect_row_counts(FILM_INTAKE.read(spark, awkward_dir))


@pytest.mark.parametrize("job", [*STORE_JOBS, stream_change_landing])
def test_rows_read_for_small_batch_do_not_scale_with_store_size(spark, tmp_path, job):
    def write_change_batch(
        data_dir: str, part: int, changes: list[tuple[int, int]]
    ) -> None:
        events = [
            (*change, FEED_START + timedelta(seconds=5 * change[0]))
            for change in changes
        ]
        write_rows(
            data_dir,
            "film_changes",
            [(*ids, "insert", ts, ts, *film(0)[1:]) for *ids, ts in events],
            part,
        )
        write_rows(
            data_dir,
            "credit_changes",
            [(*ids, 1, "insert", ts, ts) for *ids, ts in events],
            part,
        )

    def measure_incremental_rows_read(size: int, hot_film_id: int = 3) -> int:
        base_dir = tmp_path / str(size)
        film_categories = [(i, i, "War") for i in range(size)]
        data_dir = write_catalog(
            base_dir, films=list(map(film, range(size))), film_category=film_categories
        )
        write_change_batch(
            data_dir, 1, [(2 * i, i if i % 3 else hot_film_id) for i in range(size)]
        )
        job(spark, data_dir, base_dir / "store")
        write_change_batch(data_dir, 2, [(1001, 500), (2 * size, hot_film_id)])
        return rows_read(
            collect_task_metrics(
                spark,
                base_dir / "log",
                lambda: job(spark, data_dir, base_dir / "store"),
            )
        )

    assert measure_incremental_rows_read(
        10 * 8192
    ) <= 1.5 * measure_incremental_rows_read(8192)


def test_key_ranges_cover_all_keys_and_split_at_largest_gaps(spark):
    keys_df = spark.range(1000).filter(
        "id < 3 OR id BETWEEN 500 AND 510 AND id % 2 = 0 OR id = 900"
    )
    covered_df = spark.range(1000).filter(
        KeyRanges(keys_df.union(keys_df), "id", max_ranges=3).condition()
    )
    assert sorted(row.id for row in covered_df.collect()) == [
        0,
        1,
        2,
        *range(500, 511),
        900,
    ]
