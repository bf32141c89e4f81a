"""Test the data persisted by the seed, consolidate and dump jobs; their SQL definitions cover only the reports."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from reelmart.jobs.consolidate import MERGED_FILMS, consolidate, consolidate_films
from reelmart.jobs.dump import dump_export, export_dump, read_dump
from reelmart.jobs.restore import QUARANTINE, restore_dumps
from reelmart.jobs.seed import seed_catalog
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.store import TableStore
from reelmart.sources.tables import ACTORS, read_source_tables
from tests.catalogs import film, write_catalog
from tests.comparison import collect_row_counts

DAY = date(2025, 3, 10)


def test_seed_remaps_foreign_keys_and_is_idempotent(spark, tmp_path):
    films = [film(70), film(50, "5.1"), film(30, title="é" * 255)]
    actors = [(8, "A"), (4, "x" * 256)]
    link_tables = {
        "film_actors": [(70, 8), (70, 8), (50, 8), (30, 4)],
        "film_category": [(9, None, "War"), (5, 70, "War")],
    }
    data_dir = write_catalog(
        tmp_path / "data", films=films, actors=actors, **link_tables
    )
    assert collect_row_counts(
        seed_catalog(spark, data_dir, tmp_path)
    ) == collect_row_counts(seed_catalog(spark, data_dir, tmp_path))
    store = TableStore(spark, tmp_path)
    assert collect_row_counts(store.read("films")) == Counter(
        [film(1, title="é" * 255), film(2)]
    )
    assert collect_row_counts(store.read("film_actors")) == {(2, 1): 1}
    assert collect_row_counts(store.read("film_category")) == {
        (1, 2, "War"): 1,
        (2, None, "War"): 1,
    }
    assert collect_row_counts(store.read("refused_films")) == {
        (*film(50, "5.1"), "out_of_range"): 1
    }
    assert collect_row_counts(store.read("refused_film_actors")) == {
        (50, 8, "no_parent"): 1,
        (30, 4, "no_parent"): 1,
    }


def test_consolidate_remaps_foreign_keys_to_canonical_film_and_is_idempotent(
    spark, tmp_path
):
    films = [
        film(1, None, title="Old Mill"),
        film(2, None, "9.00", " old  mill"),
        film(3, "4.0", title="OLD MILL"),
    ]
    film_categories = [
        (7, 1, "War"),
        (6, 3, "war"),
        (8, 9, "Lost"),
        (9, 9, "Lost"),
        (10, None, "Lost"),
    ]
    credits = [(1, 1), (2, 1), (3, 2), (9, 1)]
    data_dir = write_catalog(
        tmp_path / "data",
        films=films,
        film_actors=credits,
        film_category=film_categories,
    )
    consolidate_films(spark, data_dir, tmp_path / "once")
    first_run_store = TableStore(spark, tmp_path / "once")
    second_run_store = TableStore(spark, tmp_path / "twice")
    consolidate(second_run_store, FilmCatalog(first_run_store.read))
    assert collect_row_counts(first_run_store.read(MERGED_FILMS)) == {
        (2, 1): 1,
        (3, 1): 1,
    }
    for store in (first_run_store, second_run_store):
        assert collect_row_counts(store.read("films")) == {
            (1, "Old Mill", date(2000, 1, 1), Decimal(5), "PG", Decimal(4)): 1
        }
        assert collect_row_counts(store.read("film_actors")) == Counter(
            [(1, 1), (1, 2), (9, 1)]
        )
        assert collect_row_counts(store.read("film_category")) == Counter(
            [(6, 1, "war"), *film_categories[2:]]
        )


def test_dump_and_restore_round_trip_preserves_source_tables(
    spark, awkward_dir, tmp_path
):
    dump_export(spark, awkward_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    restore_dumps(store, read_dump(store, DAY))
    assert store.read(QUARANTINE).count() == 0
    for table_name, source_df in read_source_tables(spark, awkward_dir).items():
        assert collect_row_counts(
            store.read(table_name).drop("line_id", "dump_date")
        ) == collect_row_counts(source_df)


def test_dump_overwrite_is_atomic(spark, clean_dir, tmp_path):
    store = TableStore(spark, tmp_path)
    actors_df = ACTORS.read(spark, clean_dir)
    export_dump(store, {"actors": actors_df}, DAY)
    export_dump(store, {"actors": actors_df.limit(0)}, DAY)
    with pytest.raises(Exception, match="planted"):
        export_dump(
            store,
            {
                "actors": actors_df.filter(
                    "actor_id < 3 OR raise_error('planted') IS NULL"
                )
            },
            DAY,
        )
    with pytest.raises(ValueError, match="Unknown source table"):
        export_dump(store, {"actors": actors_df, "players": actors_df}, DAY)
    assert len(list((tmp_path / "dumps").iterdir())) == 1
    assert [
        line.line_text for line in read_dump(store, DAY).orderBy("line_id").collect()
    ] == [
        "DROP TABLE IF EXISTS public.actors;",
        "CREATE TABLE public.actors (",
        "    actor_id bigint NOT NULL,",
        "    actor_name character varying(255) NOT NULL",
        ");",
        "COPY public.actors (actor_id, actor_name) FROM stdin;",
        "\\.",
    ]
