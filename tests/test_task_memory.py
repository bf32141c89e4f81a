"""Per-task memory usage must not grow with table size or key skew."""

from __future__ import annotations

from collections import Counter

from reelmart import session
from reelmart.learning.scores import _target_encode_by_kind
from reelmart.operators.cycles import find_member_pairs
from reelmart.plans.staging import FilmCatalog
from reelmart.quality.violations import check_relationships
from reelmart.sources.scratch import materialize
from tests.catalogs import film, write_catalog
from tests.comparison import collect_row_counts
from tests.execution import LARGE_DATA_SETTINGS, final_plan


def test_credits_join_films_and_actors_without_sorting(spark, clean_dir, configure):
    configure(LARGE_DATA_SETTINGS)
    assert "Sort" not in final_plan(
        FilmCatalog.at(spark, clean_dir).known_credits("release_date")
    )


def test_member_pair_partition_count_scales_with_data_size(
    spark, configure, monkeypatch
):
    configure({**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2000, raising=False)
    # Each group of ten members shares two teams, so every pair in the group co-occurs twice.
    memberships_df = spark.range(4000).selectExpr(
        "id DIV 2 AS member", "id DIV 20 * 2 + id % 2 AS team"
    )
    partition_sizes = collect_row_counts(
        find_member_pairs(materialize(memberships_df)).selectExpr(
            "spark_partition_id()"
        )
    )
    assert partition_sizes.total() == 400 * 45
    assert max(partition_sizes.values()) < 2000


def test_target_encoding_avoids_sorting_and_scales_partition_count(
    spark, configure, monkeypatch
):
    configure(LARGE_DATA_SETTINGS)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10, raising=False)
    films_df = spark.range(1000).selectExpr("id AS film_id", "4.0 AS label")
    encoded_df = _target_encode_by_kind(
        films_df.selectExpr("film_id", "0 AS kind", "film_id DIV 1000 AS trait"),
        films_df,
        3.0,
    )
    plan = final_plan(encoded_df)
    assert "Sort" not in plan
    assert (
        f"{max(101, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in plan
    )
    assert [row.actor for row in encoded_df.collect()] == [999 / 1003] * 1000


def test_foreign_key_violations_are_detected_without_sorting(
    spark, tmp_path, configure
):
    configure(LARGE_DATA_SETTINGS)
    data_dir = write_catalog(
        tmp_path,
        films=list(map(film, range(1000))),
        actors=[(1, "A")],
        film_actors=[(film_id, 1) for film_id in range(1000)] + [(1000, 2)],
        film_category=[(1, None, "War"), (2, 5, "War"), (3, -1, "War")],
    )
    violations_df = check_relationships(spark, data_dir)
    assert "Sort" not in final_plan(violations_df)
    assert collect_row_counts(violations_df) == Counter(
        [
            ("film_actors", "film_id", 1000, 2),
            ("film_actors", "actor_id", 2, 1000),
            ("film_category", "film_id", -1, 3),
        ]
    )
