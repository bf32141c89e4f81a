"""Boundary tests with hand-computed rows on both sides of each report threshold. All names and addresses are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from reelmart.changes.audit import change_feed_audit
from reelmart.changes.history import (
    category_daily_history,
    credit_changes_as_of,
    film_history,
)
from reelmart.quality.duplicates import duplicate_users
from reelmart.quality.monitoring import snapshot_drift, source_freshness
from reelmart.reports.films import price_outliers
from reelmart.reports.listings import filmographies, films_above_their_year, source_rows
from tests.catalogs import FEED_START, film, film_change, write_catalog
from tests.comparison import collect_row_counts

MINUTES_PER_DAY = 24 * 60
MICROSECOND = timedelta(microseconds=1)


def at(minute: int):
    return FEED_START + timedelta(minutes=minute)


def micros(minute: int) -> int:
    return int(at(minute).timestamp()) * 10**6


def credit_change(
    change_id: int, film_id: int, changed_at, op: str = "insert", captured_at=None
) -> tuple:
    return change_id, film_id, 1, op, changed_at, captured_at or changed_at


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, columns: str, **tables) -> Counter:
        return collect_row_counts(
            query(spark, write_catalog(tmp_path, **tables)).select(*columns.split())
        )

    return run_query


def test_includes_film_rated_just_above_unrounded_year_mean(run):
    films = [film(0, "3.2"), *(film(film_id, "3.5") for film_id in range(1, 100))]
    assert run(films_above_their_year, "user_rating year_avg_rating", films=films) == {
        (3.5, 3.5): 99
    }


def test_excludes_film_rated_at_year_mean(run):
    assert not run(
        films_above_their_year,
        "film_id",
        films=[film(1, "3.5"), film(2, "3.5"), film(3, None)],
    )


def test_filmography_keeps_duplicate_categories_and_nulls_unmatched_films(run):
    tables = {
        "films": [film(1)],
        "actors": [(1, "A"), (2, "B")],
        "film_actors": [(1, 1), (9, 1)],
    }
    film_categories = [(1, 1, "War"), (2, 1, "war"), (3, 9, "Lost")]
    actual = run(
        filmographies,
        "actor_id film_id category_name",
        **tables,
        film_category=film_categories,
    )
    assert actual == {(1, 1, "WAR"): 2, (1, None, None): 1, (2, None, None): 1}


def test_source_rows_reads_table_by_name_and_rejects_unknown_name(spark, clean_dir):
    assert source_rows(spark, clean_dir, "film_category").count() == 6
    with pytest.raises(ValueError, match="Unknown source table 'flims'"):
        source_rows(spark, clean_dir, "flims")


def test_history_skips_noop_update_and_adds_version_on_reinsert(run):
    changes = [
        film_change(1, 1, "3.0"),
        film_change(2, 1, None),
        film_change(3, 1, None),
        film_change(3, 1, None),
    ]
    changes += [
        film_change(4, 1, None, "delete"),
        film_change(5, 1, None, "insert"),
        film_change(6, 2, None, "delete"),
    ]
    columns = "film_id version_no user_rating valid_from valid_to is_current"
    assert run(film_history, columns, films=[film(1, "3.0")], film_changes=changes) == {
        (1, 1, 3, None, micros(2), False): 1,
        (1, 2, None, micros(2), micros(4), False): 1,
        (1, 3, None, micros(5), None, True): 1,
    }


def test_as_of_join_includes_film_change_with_same_timestamp(run):
    changes = [
        film_change(10, 1, "4.0", late_days=9),
        film_change(20, 1, None, "delete"),
    ]
    credit_events = [(1, at(10) - MICROSECOND), (1, at(10)), (1, at(20)), (2, at(30))]
    credits = [
        credit_change(change_id, *event)
        for change_id, event in enumerate(credit_events)
    ]
    columns = "change_id film_change_id film_present user_rating"
    actual = run(
        credit_changes_as_of,
        columns,
        films=[film(1)],
        film_changes=changes,
        credit_changes=2 * credits,
    )
    assert actual == Counter(
        [
            (0, None, True, 3),
            (1, 10, True, 4),
            (2, 20, False, None),
            (3, None, False, None),
        ]
    )


def test_daily_history_assigns_midnight_to_new_day_and_weights_duplicate_category_twice(
    run,
):
    changes = [
        film_change(MINUTES_PER_DAY - 1, 1, "2.0"),
        film_change(MINUTES_PER_DAY, 2, None),
        film_change(3 * MINUTES_PER_DAY, 1, None, "delete"),
    ]
    tables = {
        "films": [film(1), film(2, "4.0")],
        "film_category": [(1, 1, "War"), (2, 1, "war"), (3, 2, "War")],
    }
    assert run(
        category_daily_history,
        "as_of_date total_films avg_user_rating",
        **tables,
        film_changes=changes,
    ) == {
        (date(2025, 3, 10), 2, Decimal("2.67")): 1,
        (date(2025, 3, 11), 2, 2): 1,
        (date(2025, 3, 13), 1, None): 1,
    }


def test_freshness_flags_late_above_one_hour_and_stale_at_one_day(run):
    credits = [
        credit_change(1, 1, at(0), captured_at=at(60)),
        credit_change(2, 1, at(0), captured_at=at(60) + MICROSECOND),
        credit_change(3, 1, at(2 * MINUTES_PER_DAY) + MICROSECOND),
    ]
    assert run(
        source_freshness,
        "captured_changes late_changes age_seconds stale",
        credit_changes=2 * credits,
    ) == {
        (2, 1, 86400, True): 1,
        (0, 0, 172800, True): 1,
        (1, 0, 86399, False): 1,
    }


def test_drift_alerts_above_ten_percent_row_count_or_five_point_null_rate_change(run):
    counts_by_day = {
        1: (200, 0),
        2: (220, 11),
        4: (220, 23),
        5: (197, 21),
        6: (197, 21),
    }
    rows = [
        (
            film_id,
            date(2025, 3, day),
            *film(film_id, price=None if film_id < null_price_count else "1")[1:],
        )
        for day, (row_count, null_price_count) in counts_by_day.items()
        for film_id in range(row_count)
    ]
    assert run(
        snapshot_drift,
        "extra_rows size_change_percentage alert",
        film_snapshots=[*rows, rows[-1]],
    ) == Counter(
        [
            (0, None, False),
            (0, 10, False),
            (0, 0, True),
            (0, Decimal("-10.45"), True),
            (1, 0, True),
        ]
    )


def test_price_at_iqr_fence_is_not_an_outlier(run):
    prices = ["0.99", "1", "4", "4", "5", "5", "6", "6", "9", "9.01", None]
    films = [film(film_id, price=price) for film_id, price in enumerate(prices)]
    assert run(price_outliers, "film_id q1 q3 side", films=films) == {
        (0, 4, 6, "low"): 1,
        (9, 4, 6, "high"): 1,
    }


def test_email_matching_ignores_case_trims_spaces_and_skips_malformed(run):
    emails = [
        " Kim@Example.com ",
        "kim@example.com",
        "k im@example.com",
        *2 * ["", None, "kim", "a@b@example.com"],
    ]
    users = [(user_id, None, None, email, None) for user_id, email in enumerate(emails)]
    assert run(duplicate_users, "id first_id group_size", users=users) == {
        (0, 0, 2): 1,
        (1, 0, 2): 1,
    }


def test_audit_reports_each_violation_and_allows_simultaneous_credit_delete(run):
    changes = [
        film_change(1, 1, "3.0", "insert", late_days=1),
        film_change(2, 1, None, "delete"),
    ]
    changes += [film_change(3, 1, "3.0"), film_change(4, 2, None, "delete")]
    credits = [
        credit_change(1, 1, at(2) + MICROSECOND, "delete"),
        credit_change(2, 2, at(4), "delete"),
    ]
    tables = {"films": [film(1), film(2)], "film_actors": [(1, 1), (2, 1)]}
    actual = run(
        change_feed_audit,
        "change_id finding",
        **tables,
        film_changes=changes,
        credit_changes=credits,
    )
    assert actual == Counter(
        [
            (1, "duplicate_key"),
            (1, "overtaken"),
            (2, "still_credited"),
            (3, "missing_row"),
        ]
    )
