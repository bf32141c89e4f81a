from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from reelmart.jobs.intake import (
    REJECTED_CREDITS,
    REJECTED_FILMS,
    load_typed_rows,
    write_constrained,
)
from reelmart.sources.store import TableStore
from tests.catalogs import FEED_START, clean_catalog, film, write_catalog, write_rows
from tests.comparison import fetch, collect_row_counts


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "empty_dir"])
def test_credit_load_matches_sequential_batch_processing(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    film_ids, actor_ids = (
        {row[0] for row in fetch(data_dir, f"FROM {table}")}
        for table in ("films", "actors")
    )
    credits = set(fetch(data_dir, "FROM film_actors"))
    batches = defaultdict(list)
    expected = []
    for _, batch_id, *pair in fetch(data_dir, "FROM credit_intake ORDER BY batch_id"):
        batches[batch_id].append(tuple(pair))
    for batch_id, pairs in batches.items():
        invalid_count = sum(
            pair[0] not in film_ids
            or pair[1] not in actor_ids
            or pair in credits
            or pairs.count(pair) > 1
            for pair in pairs
        )
        credits.update([] if invalid_count else pairs)
        expected.append(
            (batch_id, len(pairs), invalid_count, not invalid_count, len(credits))
        )

    assert sorted(write_constrained(spark, data_dir, tmp_path).collect()) == expected
    assert collect_row_counts(
        TableStore(spark, tmp_path).read("film_actors")
    ) == Counter(credits)


@pytest.mark.parametrize(("width", "one_range"), [(2, "true"), (3, "false")])
def test_accepts_every_nth_batch_in_long_chain_of_key_conflicts(
    spark, tmp_path, configure, width, one_range
):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": one_range,
        }
    )
    incoming_credits = [
        (width * batch_id + offset, batch_id, 1, batch_id + offset)
        for batch_id in range(1000)
        for offset in range(width)
    ]
    actors = [(actor_id, "A") for actor_id in range(1000 + width)]
    report_df = write_constrained(
        spark,
        write_catalog(
            tmp_path, films=[film(1)], actors=actors, credit_intake=incoming_credits
        ),
    )
    assert sorted(
        row.batch_id for row in report_df.filter("accepted").collect()
    ) == list(range(0, 1000, width))


def test_rejected_credits_list_violated_constraints(spark, tmp_path):
    incoming_credits = [
        (1, None, 1),
        (2, 1, 1),
        (3, 9, 9),
        (3, 3, 1),
        (4, 3, 1),
        (5, 3, 1),
    ]
    data_dir = write_catalog(
        tmp_path / "data",
        **clean_catalog(),
        credit_intake=[
            (intake_id, *credit) for intake_id, credit in enumerate(incoming_credits)
        ],
    )
    first_report = collect_row_counts(
        write_constrained(spark, data_dir, tmp_path / "store")
    )
    assert (
        collect_row_counts(write_constrained(spark, data_dir, tmp_path / "store"))
        == first_report
    )
    rejected_df = TableStore(spark, tmp_path / "store").read(REJECTED_CREDITS)
    assert sorted(rejected_df.select("batch_id", "broken_constraints").collect()) == [
        (1, "not_null"),
        (2, "primary_key"),
        (3, "foreign_key(film_id),foreign_key(actor_id)"),
        (5, "primary_key"),
    ]


def test_film_load_is_idempotent_and_new_batches_continue_id_sequence(spark, tmp_path):
    incoming_films = [
        (90, 1, "Second", "1"),
        (10, 1, "First", "1"),
        (20, 2, "Sound but refused", "1"),
        (30, 2, None, "1,5"),
    ]
    rows = [
        (intake_id, batch_id, FEED_START, title, None, price, None, None)
        for intake_id, batch_id, title, price in incoming_films
    ]
    data_dir = write_catalog(tmp_path / "data", film_intake=rows)
    first_load_rows = collect_row_counts(
        load_typed_rows(spark, data_dir, tmp_path / "store")
    )
    assert (
        collect_row_counts(load_typed_rows(spark, data_dir, tmp_path / "store"))
        == first_load_rows
    )
    write_rows(
        data_dir,
        "film_intake",
        [(5, 3, FEED_START, "Third", None, None, None, None)],
        part=1,
    )
    films_df = load_typed_rows(spark, data_dir, tmp_path / "store")
    assert sorted(films_df.select("film_id", "title").collect()) == [
        (1, "First"),
        (2, "Second"),
        (3, "Third"),
    ]
    rejected_df = TableStore(spark, tmp_path / "store").read(REJECTED_FILMS)
    assert collect_row_counts(
        rejected_df.select("batch_id", "intake_id", "price", "faulty_columns")
    ) == {(2, 30, "1,5", "title,price"): 1}
