from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from reelmart.definitions import get_sql_by_name
from reelmart.learning import suggestions
from reelmart.learning.scores import predict_user_rating
from reelmart.learning.segments import actor_segments
from reelmart.learning.suggestions import predict_category
from tests.catalogs import edge_case_catalog, film, write_catalog
from tests.comparison import assert_matches_sql, fetch, collect_row_counts
from tests.execution import LARGE_DATA_SETTINGS, rows_shuffled, collect_task_metrics


@pytest.fixture(scope="module")
def relabelled_dir(tmp_path_factory) -> str:
    """Copies of the edge-case catalog with different ratings or categories for the held-out films."""
    tables = edge_case_catalog()
    films = [
        (*row[:-1], Decimal("1.1")) if row[0] % 5 == 0 else row
        for row in tables["films"]
    ]
    film_categories = [
        (*row[:-1], "Other") if (row[1] or 0) % 5 == 0 else row
        for row in tables["film_category"]
    ]
    root = tmp_path_factory.mktemp("relabelled")
    write_catalog(root / "scores", **{**tables, "films": films})
    write_catalog(root / "genres", **{**tables, "film_category": film_categories})
    return str(root)


def test_predicted_ratings_beat_mean_baseline_on_holdout(spark, medium_dir):
    rated = [
        row
        for row in predict_user_rating(spark, medium_dir).collect()
        if row.user_rating is not None
    ]
    train_mean = np.mean([float(row.user_rating) for row in rated if not row.held_out])
    actual, predicted = np.array(
        [
            (float(row.user_rating), row.predicted_rating)
            for row in rated
            if row.held_out
        ]
    ).T
    assert len(actual) >= 500
    assert np.linalg.norm(actual - predicted) <= 0.8 * np.linalg.norm(
        actual - train_mean
    )


def test_predicts_rating_for_every_film_without_label_leakage(
    spark, awkward_dir, relabelled_dir
):
    original, relabelled = (
        collect_row_counts(
            predict_user_rating(spark, data_dir).select("film_id", "predicted_rating")
        )
        for data_dir in (awkward_dir, f"{relabelled_dir}/scores")
    )
    assert original == relabelled
    assert original.total() == len(edge_case_catalog()["films"])
    assert all(1 <= rating <= 5 for _, rating in original)


def test_predicted_categories_beat_majority_class_baseline_on_holdout(
    spark, medium_dir
):
    labels = set(
        fetch(
            medium_dir,
            f"SELECT film_id, category_name FROM ({get_sql_by_name('films_by_genre')})",
        )
    )
    holdout_rows = (
        predict_category(spark, medium_dir)
        .filter("held_out AND has_category")
        .collect()
    )
    assert len(holdout_rows) >= 500
    hit_rate = np.mean(
        [(row.film_id, row.predicted_category) in labels for row in holdout_rows]
    )
    assert (
        hit_rate
        >= np.mean([(row.film_id, "DRAMA") in labels for row in holdout_rows]) + 0.25
    )


def test_predicts_category_for_every_film_without_label_leakage(
    spark, awkward_dir, relabelled_dir
):
    original, relabelled = (
        collect_row_counts(predict_category(spark, data_dir))
        for data_dir in (awkward_dir, f"{relabelled_dir}/genres")
    )
    assert original == relabelled
    assert original.total() == len(edge_case_catalog()["films"])
    assert all(row[-1] is not None for row in original)


@pytest.mark.parametrize("broadcast_ballots", [0, 3, 1000])
def test_category_votes_are_aggregated_without_shuffling_each_vote(
    spark, tmp_path, configure, monkeypatch, broadcast_ballots
):
    configure(LARGE_DATA_SETTINGS)
    monkeypatch.setattr(
        suggestions, "MAX_BROADCAST_BALLOTS", broadcast_ballots, raising=False
    )
    film_ids = range(2020)
    data_dir = write_catalog(
        tmp_path / "data",
        films=[film(film_id, title="The End of It All") for film_id in film_ids],
        film_actors=[(film_id, film_id % 101) for film_id in film_ids],
        film_category=[
            (film_id, film_id, f"Genre {film_id % 101}") for film_id in film_ids
        ],
    )
    rows = []
    tasks = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: rows.extend(predict_category(spark, data_dir).collect()),
    )
    assert sorted((row.film_id, row.predicted_category) for row in rows) == [
        (i, f"GENRE {i % 101}") for i in film_ids
    ]
    assert rows_shuffled(tasks) < 40 * len(film_ids)


def test_empty_training_set_yields_neutral_rating_and_null_category(spark, tmp_path):
    data_dir = write_catalog(
        tmp_path, films=[film(5), film(6, None)], film_category=[(1, 5, "Drama")]
    )
    assert [
        row.predicted_rating for row in predict_user_rating(spark, data_dir).collect()
    ] == [3, 3]
    assert set(collect_row_counts(predict_category(spark, data_dir))) == {
        (5, True, True, None),
        (6, False, False, None),
    }


def test_segments_are_compact_and_ordered_by_film_count(spark, medium_dir):
    table = np.array(
        actor_segments(spark, medium_dir).drop("actor_id").collect(), dtype=float
    )
    segments = table[:, -1].astype(int)
    features = np.column_stack([np.log(table[:, 0]), table[:, 1:-1]])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.6 * (points**2).sum()
    )
    assert centroids[0, 0] < 0 < centroids[-1, 0]


@pytest.mark.parametrize("folder", ["awkward_dir", "clean_dir", "empty_dir"])
def test_segments_preserve_exact_actor_metrics(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        SELECT actor_id, total_films, avg_film_price, avg_user_rating, career_span_years
        FROM ({get_sql_by_name("actor_figures")}) JOIN ({get_sql_by_name("career_spans")}) USING (actor_id)
        WHERE avg_film_price IS NOT NULL AND avg_user_rating IS NOT NULL"""
    assert_matches_sql(
        actor_segments(spark, data_dir)
        .filter("segment BETWEEN 0 AND 5")
        .drop("segment"),
        expected_sql,
        data_dir,
    )
