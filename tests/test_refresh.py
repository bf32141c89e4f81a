from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelmart.cli import main
from reelmart.definitions import get_sql_by_name
from reelmart.jobs.load import describe_load, load
from reelmart.jobs.refresh import Refresh, StageFailed, describe_rebuild
from reelmart.plans.star_schema import MARTS, build
from reelmart.sources.scratch import get_shared_folder
from reelmart.sources.tables import read_source_tables
from reelmart.sources.warehouse import Warehouse
from tests.catalogs import clean_catalog, film, write_catalog
from tests.comparison import assert_matches_sql, collect_row_counts


@pytest.fixture(scope="module")
def next_night_dir(tmp_path_factory) -> str:
    """The clean catalog with film 1 deleted, film 5 updated and film 6 inserted with a null price."""
    tables = clean_catalog()
    films = [*tables["films"][1:4], film(5), film(6, price=None)]
    return write_catalog(
        tmp_path_factory.mktemp("next_night"), **{**tables, "films": films}
    )


def test_load_propagates_deletes_and_is_idempotent(
    spark, clean_dir, next_night_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    load(warehouse, read_source_tables(spark, clean_dir))
    scratch_before = warehouse.store.files.names(get_shared_folder(spark))
    with warehouse.snapshot() as previous_snapshot:
        for _ in range(2):
            load(warehouse, read_source_tables(spark, next_night_dir))
        report_df = describe_load(warehouse, previous_snapshot)
    assert set(collect_row_counts(report_df)) == {
        ("films", 5, 5, 2, 2, 0),
        ("actors", 4, 4, 0, 0, 0),
        ("film_actors", 5, 5, 0, 0, 3),
        ("film_category", 6, 6, 0, 0, 2),
        ("users", 1, 1, 0, 0, 0),
    }
    assert warehouse.store.files.names(get_shared_folder(spark)) == scratch_before
    retained_for_open_readers = [
        path.split("/")[-2] for path in warehouse.store.unused_folders()
    ]
    assert sorted(retained_for_open_readers) == sorted(warehouse.store.tables)


def test_failed_load_preserves_existing_tables_and_skips_build(
    spark, clean_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    load(warehouse, read_source_tables(spark, clean_dir))
    corrupt_dir = write_catalog(tmp_path / "source")
    (tmp_path / "source/users.parquet/1.parquet").write_text(
        "made-up damage for the test"
    )
    assert (
        main(
            ["refresh", "--source", corrupt_dir, "--warehouse", warehouse.store.root],
            spark,
        )
        == 1
    )
    reopened = Warehouse(spark, tmp_path / "warehouse")
    assert reopened.read("films").count() == 5
    assert reopened.store.notes["refresh"]["stages"] == {
        "load": {"attempts": 1, "outcome": "stopped"}
    }


def test_failed_build_resumes_without_reloading(
    spark, clean_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    original_publish = warehouse.publish_table

    def publish_or_fail(name, df, *args):
        output_df = (
            df.filter("film_id < 5 OR raise_error('planted') IS NULL")
            if name == "dim_films"
            else df
        )
        original_publish(name, output_df, *args)

    monkeypatch.setattr(warehouse, "publish_table", publish_or_fail)
    with pytest.raises(StageFailed, match="build"):
        Refresh(
            warehouse, lambda: read_source_tables(spark, clean_dir), "tonight"
        ).run()
    reopened = Warehouse(spark, tmp_path)
    assert set(MARTS) - set(reopened.store.tables) == {"dim_films"}

    resumed = Refresh(reopened, lambda: pytest.fail("loaded again"), "tonight")
    resumed.run()
    assert set(collect_row_counts(resumed.stage_report())) == {
        ("load", 1, 5, 21),
        ("build", 2, 12, 52),
        ("test", 1, 50, 0),
    }


def inject_publish_failure(warehouse: Warehouse, monkeypatch, *marts: str) -> None:
    original_publish = warehouse.publish_table

    def publish_or_fail(name, *args):
        if name in marts:
            raise OSError("planted")
        original_publish(name, *args)

    monkeypatch.setattr(warehouse, "publish_table", publish_or_fail)


def test_retry_reuses_completed_marts_and_rollups(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    failing_marts = ["dim_films", "fct_films", "dim_actors", "fct_actors_summary"]
    inject_publish_failure(warehouse, monkeypatch, *failing_marts)
    with pytest.raises(StageFailed, match="planted"):
        Refresh(
            warehouse,
            lambda: read_source_tables(spark, awkward_dir),
            "tonight",
            test=False,
        ).run()

    reopened = Warehouse(spark, tmp_path)
    monkeypatch.setattr(
        reopened, "in_buckets", lambda *_: pytest.fail("rolled up again")
    )
    Refresh(reopened, lambda: pytest.fail("loaded again"), "tonight", test=False).run()
    assert {
        name: reopened.store.tables[name] for name in warehouse.store.tables
    } == warehouse.store.tables
    for name in MARTS:
        assert_matches_sql(reopened.read(name), get_sql_by_name(name), awkward_dir)


@pytest.mark.parametrize("meanwhile", ["another load", "a lost file"])
def test_retry_does_not_reuse_stale_or_incomplete_outputs(
    spark, clean_dir, next_night_dir, tmp_path, monkeypatch, meanwhile
):
    warehouse = Warehouse(spark, tmp_path)
    marts = ["dim_films", "fct_films"]
    data_dir = clean_dir
    load(warehouse, read_source_tables(spark, data_dir))
    inject_publish_failure(warehouse, monkeypatch, "fct_films")
    with pytest.raises(OSError, match="planted"):
        build(warehouse, marts, "tonight")

    reopened = Warehouse(spark, tmp_path)
    if meanwhile == "another load":
        load(reopened, read_source_tables(spark, data_dir := next_night_dir))
    else:
        rollup_dir = Path(
            urlparse(reopened.store.notes["built_film_lists"]["folder"]).path
        )
        max(rollup_dir.glob("part-*"), key=lambda file: file.stat().st_size).unlink()
    scratch_before = reopened.store.files.names(get_shared_folder(spark))
    build(reopened, marts, "tonight")
    assert reopened.store.files.names(get_shared_folder(spark)) == scratch_before
    for name in marts:
        assert_matches_sql(reopened.read(name), get_sql_by_name(name), data_dir)


def test_stage_is_retried_at_most_once(spark, tmp_path):
    refresh = Refresh(
        Warehouse(spark, tmp_path),
        lambda: read_source_tables(spark, tmp_path / "absent"),
    )
    for message in ("stopped", "stopped", "has used its 2 attempts"):
        with pytest.raises(StageFailed, match=message):
            refresh.run()
    assert refresh.progress == {"load": {"attempts": 2, "outcome": "stopped"}}


def test_cli_runs_consecutive_nightly_refreshes(
    spark, clean_dir, next_night_dir, tmp_path, capsys
):
    def run_cli(*args: str) -> int:
        return main([*args, "--warehouse", str(tmp_path)], spark)

    assert run_cli("refresh", "--source", clean_dir) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1 + 67
    with Warehouse(spark, tmp_path).snapshot() as previous_snapshot:
        assert run_cli("refresh", "--source", next_night_dir, "--skip-tests") == 0
        rebuild_report = set(
            collect_row_counts(
                describe_rebuild(Warehouse(spark, tmp_path), previous_snapshot)
            )
        )
    assert rebuild_report >= {
        ("dim_films", 5, 5, 1, 1),
        ("fct_film_ratings", 5, 5, 1, 1),
        ("dim_actors", 4, 4, 0, 0),
    }

    capsys.readouterr()
    assert run_cli("test") == 1
    failed_checks = [
        line.split()[:2]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith("fail")
    ]
    assert sorted(failed_checks) == [["films", "price"], ["stg_films", "price"]]


def test_cli_passes_typed_query_parameters(spark, clean_dir, tmp_path):
    run_args = [
        "run",
        "category_films_since",
        "--data",
        clean_dir,
        "--output",
        str(tmp_path / "found"),
    ]
    assert main([*run_args, "--set", "genre=WAR"], spark) == 1
    assert (
        main([*run_args, "--set", "category=DRAMA", "--set", "year=2000"], spark) == 0
    )
    assert [
        row.film_id for row in spark.read.parquet(str(tmp_path / "found")).collect()
    ] == [2]


def test_cli_runs_stages_individually(spark, clean_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    assert main(["build", "--model", "dim_films", *warehouse_args], spark) == 1
    for command in (
        ["load", "--source", clean_dir],
        ["build", "--model", "dim_films"],
        ["lookup", "Old Mill"],
    ):
        assert main([*command, *warehouse_args], spark) == 0
    assert "Bo Lund" in capsys.readouterr().out
    assert set(MARTS) & set(Warehouse(spark, tmp_path).store.tables) == {"dim_films"}
