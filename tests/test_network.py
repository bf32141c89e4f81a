"""Compare the network reports with in-memory reference implementations on small catalogs."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from reelmart.network.costars import approx_costar_reach, costar_pairs
from reelmart.network.structure import (
    actor_communities,
    actor_influence,
    actor_separation,
    costar_components,
)
from reelmart.operators import graph
from reelmart.sources.files import FileSystem
from reelmart.sources.scratch import get_shared_folder
from tests.catalogs import film, write_catalog
from tests.comparison import fetch, collect_row_counts
from tests.execution import rows_shuffled, collect_task_metrics


class ReferenceCostarGraph:
    def __init__(self, data_dir: str) -> None:
        self.actors = [
            actor
            for (actor,) in fetch(data_dir, "SELECT actor_id FROM actors ORDER BY 1")
        ]
        self.films = defaultdict(set)
        self.casts = defaultdict(set)
        valid_credits_sql = "FROM film_actors SEMI JOIN films USING (film_id) SEMI JOIN actors USING (actor_id)"
        for film_id, actor in fetch(data_dir, valid_credits_sql):
            self.films[actor].add(film_id)
            self.casts[film_id].add(actor)

    def met_by(self, actor: int) -> set[int]:
        return {
            costar
            for film_id in self.films.get(actor, ())
            for costar in self.casts[film_id]
        }

    def distances(self, origin: int) -> dict[int, int]:
        distance_by_actor, queue = {origin: 0}, [origin]
        for actor in queue:
            for costar in self.met_by(actor) - distance_by_actor.keys():
                distance_by_actor[costar] = distance_by_actor[actor] + 1
                queue.append(costar)
        return distance_by_actor


def write_catalog_from_credits(output_dir, credits) -> str:
    films, actors = map(set, zip(*credits, strict=True))
    return write_catalog(
        output_dir,
        film_actors=credits,
        films=list(map(film, films)),
        actors=[(actor, "A") for actor in actors],
    )


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_connected_components_match_reference(spark, data_dir):
    network = ReferenceCostarGraph(data_dir)
    expected = [
        (actor, min(component), len(component))
        for actor in network.actors
        for component in [network.distances(actor)]
    ]
    assert collect_row_counts(costar_components(spark, data_dir)) == Counter(expected)


def test_long_chain_forms_single_component(spark, tmp_path):
    data_dir = write_catalog_from_credits(
        tmp_path, [(i, i + offset) for i in range(500) for offset in (0, 1)]
    )
    assert set(
        collect_row_counts(costar_components(spark, data_dir).drop("actor_id"))
    ) == {(0, 501)}


def test_separation_origin_defaults_to_actor_with_most_films(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_LOOSE_LEVELS", 3)
    network = ReferenceCostarGraph(data_dir)
    origin = max(network.actors, key=lambda actor: len(network.films.get(actor, ())))
    distances = network.distances(origin)
    assert collect_row_counts(actor_separation(spark, data_dir)) == Counter(
        (actor, origin, distances.get(actor)) for actor in network.actors
    )


def test_separation_from_explicit_origin(spark, clean_dir):
    assert set(collect_row_counts(actor_separation(spark, clean_dir, origin=2))) == {
        (1, 2, 1),
        (2, 2, 0),
        (3, 2, 1),
        (4, 2, None),
    }


def test_influence_is_within_half_percent_of_exact_pagerank(spark, data_dir):
    network = ReferenceCostarGraph(data_dir)
    index = {actor: i for i, actor in enumerate(network.films)}
    transition_matrix = np.zeros((len(index), len(index)))
    for actor, films in network.films.items():
        for cast in map(network.casts.get, films):
            transition_matrix[[index[costar] for costar in cast], index[actor]] += (
                1 / len(films) / len(cast)
            )
    exact = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix, np.full(len(index), 0.15)
    )

    rows = actor_influence(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (actor, len(films)) for actor, films in network.films.items()
    )
    assert [row.influence for row in rows] == pytest.approx(
        [exact[index[row.actor_id]] for row in rows], rel=0.005
    )


def test_detects_communities_despite_placeholder_actor_and_noise_edges(spark, tmp_path):
    rng, placeholder = Random(3), 999
    credits = {
        (film_id, actor)
        for film_id in range(480)
        for actor in [
            *rng.sample(range(film_id % 8, 160, 8), 4),
            rng.randrange(160),
            placeholder,
        ]
    }
    rows = actor_communities(
        spark, write_catalog_from_credits(tmp_path, sorted(credits))
    ).collect()
    assert {
        row.actor_id: row.community_id for row in rows if row.actor_id != placeholder
    } == {actor: actor % 8 for actor in range(160)}
    assert (
        sorted({row[1:] for row in rows}, key=lambda community: community[1])[-1][1]
        == 21
    )
    assert all(row.converged for row in rows)


def test_community_detection_reports_non_convergence(spark, small_dir, caplog):
    assert not any(
        row.converged
        for row in actor_communities(spark, small_dir, max_passes=1).collect()
    )
    assert "still changed their community in pass 1" in caplog.text


def test_approx_costar_reach_is_within_tolerance(spark, data_dir):
    network = ReferenceCostarGraph(data_dir)
    rows = sorted(approx_costar_reach(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (actor, len(network.films.get(actor, ()))) for actor in network.actors
    ]
    exact = [len(network.met_by(actor) - {actor}) for actor in network.actors]
    assert [row.approx_costars for row in rows] == pytest.approx(exact, rel=0.05)


def test_large_cast_film_is_counted_without_generating_all_pairs(spark, tmp_path):
    # Self-joining this cast would produce five billion pairs.
    large_cast_credits = [(0, actor) for actor in range(100_000)]
    small_cast_credits = [(1 + actor // 2, actor) for actor in range(100_000)]
    pairs_df = costar_pairs(
        spark,
        write_catalog_from_credits(tmp_path, large_cast_credits + small_cast_credits),
    ).select("actor_a", "actor_b", "shared_films")
    assert collect_row_counts(pairs_df) == Counter(
        (actor, actor + 1, 2) for actor in range(0, 100_000, 2)
    )


@pytest.mark.parametrize(
    "query",
    [
        costar_components,
        actor_separation,
        actor_influence,
        actor_communities,
        approx_costar_reach,
    ],
)
def test_empty_catalog_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_overlapping_large_casts_and_placeholder_actor_avoid_join_explosion(
    spark, tmp_path
):
    grid_credits = [
        (film_id, actor)
        for actor in range(200 * 201)
        for film_id in (actor // 201, 200 + actor % 201)
    ]
    credits = grid_credits + [(film_id, -1) for film_id in range(20_000)]
    data_dir = write_catalog_from_credits(tmp_path / "data", credits)
    pairs = []
    tasks = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: pairs.extend(costar_pairs(spark, data_dir).collect()),
    )
    assert sorted(pair[:3] for pair in pairs) == [
        (-1, actor, 2) for actor in range(200 * 201)
    ]
    assert rows_shuffled(tasks) < 12 * len(credits)


def test_series_cast_is_paired_once_per_episode(spark, tmp_path):
    credits = [(episode, actor) for episode in range(30) for actor in range(40)]
    data_dir = write_catalog_from_credits(tmp_path / "data", credits)
    pairs = []
    tasks = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: pairs.extend(costar_pairs(spark, data_dir).collect()),
    )
    assert Counter(pair.shared_films for pair in pairs) == {30: 780}
    assert rows_shuffled(tasks) < 6 * 30 * 780


@pytest.mark.parametrize(
    "query", [costar_components, actor_separation, actor_influence, actor_communities]
)
def test_iterative_queries_clean_up_intermediate_checkpoints(spark, clean_dir, query):
    scratch_before = FileSystem(spark).names(get_shared_folder(spark))
    assert query(spark, clean_dir).count() >= 3
    assert (
        len(FileSystem(spark).names(get_shared_folder(spark)))
        == len(scratch_before) + 1
    )
