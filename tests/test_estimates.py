from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from reelmart.definitions import get_sql_by_name
from reelmart.reports.estimates import (
    HOT_KEY_COLUMNS,
    approx_category_reach,
    approx_hot_keys,
    approx_price_percentiles,
)
from tests.comparison import fetch


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_category_reach_is_within_five_percent(spark, data_dir):
    exact_rows = fetch(
        data_dir,
        f"""SELECT category_name, period, count(*), count(DISTINCT actor_id)
            FROM ({get_sql_by_name("films_by_genre")}) JOIN film_actors USING (film_id) JOIN actors USING (actor_id),
                 unnest(['all', coalesce((release_year // 10 * 10)::VARCHAR, 'undated')]) periods(period)
            GROUP BY ALL""",
    )
    rows = sorted(approx_category_reach(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [row[:3] for row in sorted(exact_rows)]
    assert [row.approx_actors for row in rows] == pytest.approx(
        [row[3] for row in sorted(exact_rows)], rel=0.05
    )


def test_price_percentile_rank_error_is_within_one_percent(spark, data_dir):
    priced_films_sql = (
        f"FROM ({get_sql_by_name('films_by_genre')}) WHERE price IS NOT NULL"
    )
    prices_by_genre = dict(
        fetch(
            data_dir,
            f"SELECT category_name, list(price ORDER BY price) {priced_films_sql} GROUP BY ALL",
        )
    )
    rows = approx_price_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (genre, pct) for genre in sorted(prices_by_genre) for pct in (25, 50, 75, 95)
    ]
    for genre, pct, count, price in rows:
        assert count == len(prices_by_genre[genre]) and price in prices_by_genre[genre]
        assert (
            bisect_right(prices_by_genre[genre], price) >= (pct - 1) / 100 * count - 1
        )
        assert bisect_left(prices_by_genre[genre], price) <= (pct + 1) / 100 * count + 1


def test_reports_all_hot_keys_and_no_rare_keys(spark, data_dir):
    rows = approx_hot_keys(spark, data_dir).collect()
    for table, column in [
        (table.name, column)
        for table, columns in HOT_KEY_COLUMNS.items()
        for column in columns
    ]:
        exact_counts = dict(
            fetch(data_dir, f"SELECT {column}, count(*) FROM {table} GROUP BY ALL")
        )
        total_rows = sum(exact_counts.values())
        reported_by_key = {
            row.hot_id: row for row in rows if row[:2] == (table, column)
        }
        assert reported_by_key.keys() >= {
            key for key, count in exact_counts.items() if count >= total_rows / 100
        }
        for key, row in reported_by_key.items():
            assert row.table_rows == total_rows
            assert (
                abs(row.approx_rows - exact_counts[key])
                <= total_rows / 200
                <= exact_counts[key]
            )
