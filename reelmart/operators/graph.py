"""Graph algorithms in which two members are adjacent if they share a team.

They operate on the bipartite (`member`, `team`) edges and never enumerate member pairs: each iteration
sends one value from each member to its teams and one from each team back, so cost is linear in team
size. Every iteration is materialized, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by, xxhash64

from reelmart.operators.grouping import union_by_name
from reelmart.operators.joins import SaltedTable, join_lookup
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import materialize, release, checkpoint_iteration

# Breadth-first search prunes visited members once their count reaches this fraction of the remaining memberships.
MIN_PRUNE_FRACTION = 0.05
MIN_PRUNE_COUNT = 10_000
MAX_LOOSE_LEVELS = 32


class MembershipGraph:
    """Distinct, materialized memberships, cached by member and by team. Use a `with` block to release the caches."""

    def __init__(self, memberships: DataFrame) -> None:
        self._memberships = memberships
        self._by_member, self._by_team = run_in_parallel(
            memberships.sparkSession,
            lambda key: SaltedTable(memberships, key),
            ["member", "team"],
        )

    def __enter__(self) -> MembershipGraph:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._by_member.release()
        self._by_team.release()

    def to_teams(self, member_df: DataFrame) -> DataFrame:
        """Propagate each member's rows to every `team` of that member."""
        return self._by_member.join(member_df).drop("member")

    def to_members(self, team_df: DataFrame) -> DataFrame:
        """Propagate each team's rows to every `member` of that team."""
        return self._by_team.join(team_df).drop("team")

    def degrees(self) -> tuple[DataFrame, int, int]:
        """Return each member's degree (`teams`), the member count and the membership count."""
        degrees = materialize(
            self._memberships.groupBy("member").agg(F.count("*").alias("teams"))
        )
        member_count, membership_count = degrees.agg(
            F.count("*"), F.sum("teams")
        ).first()
        return degrees, member_count, membership_count or 0


def distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest-path `distance` from `sources` to each reachable member, using breadth-first search.

    Most members are visited in the first few iterations. Their memberships are then pruned, so the
    long tail of remaining iterations runs on a small table.
    """
    edge_checkpoints = []
    compacted_levels = []
    levels = [sources.selectExpr("member", "0 AS distance")]
    edge_count = memberships.count()
    visited_count = 0
    frontier_size = 0
    for distance in count(1):
        teams = (
            join_lookup(memberships, levels[-1], ["member"], "left_semi")
            .select("team")
            .distinct()
        )
        neighbours = join_lookup(memberships, teams, ["team"], "left_semi").selectExpr(
            "member", f"{distance} AS distance"
        )
        # The graph is undirected, so any neighbour already visited is in one of the last two levels.
        min_distances = (
            union_by_name([neighbours, *levels[-2:]])
            .groupBy("member")
            .agg(F.min("distance").alias("distance"))
        )
        frontier = materialize(min_distances.filter(f"distance = {distance}"))
        visited_count = visited_count + frontier_size
        frontier_size = frontier.count()
        if not frontier_size:
            return union_by_name(compacted_levels + levels)
        if (
            visited_count >= max(MIN_PRUNE_FRACTION * edge_count, MIN_PRUNE_COUNT)
            or len(levels) > MAX_LOOSE_LEVELS
        ):
            memberships = checkpoint_iteration(
                join_lookup(
                    memberships, union_by_name(levels), ["member"], "left_anti"
                ),
                *edge_checkpoints,
            )
            edge_checkpoints = [memberships]
            compacted_levels = [
                *compacted_levels,
                checkpoint_iteration(union_by_name(levels), *levels),
            ]
            levels = []
            edge_count, visited_count = memberships.count(), 0
        levels.append(frontier)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return a connected component `label` for each member that has a teammate.

    Each team is converted to a star graph centred on its member with the lowest hash.
    """
    representatives = memberships.groupBy("team").agg(
        _min_by_hash("member").alias("neighbour")
    )
    return connect(join_lookup(memberships, representatives, ["team"]).drop("team"))


def connect(edges: DataFrame) -> DataFrame:
    """Return a materialized connected component `label` per `member` of a (`member`, `neighbour`) edge list.

    Each iteration contracts every member into the minimum neighbour of its minimum neighbour, and keeps
    the edges between different labels. Because the minimum is taken over a hash of the id, even a long
    path shrinks by a constant factor per iteration.
    """
    edges = materialize(edges.filter("member <> neighbour"))
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        candidate_labels = edges.selectExpr(
            "explode(array(member, neighbour)) AS member",
            "if(xxhash64(member) < xxhash64(neighbour), member, neighbour) AS label",
        )
        parents = candidate_labels.groupBy("member").agg(
            _min_by_hash("label").alias("label")
        )
        label_mappings.append(materialize(relabelled(parents, "label", parents)))
        contracted_edges = relabelled(
            relabelled(edges, "member", label_mappings[-1]),
            "neighbour",
            label_mappings[-1],
        )
        edges = checkpoint_iteration(
            contracted_edges.filter("member <> neighbour").distinct(), edges
        )
    release(edges)
    if len(label_mappings) == 1:
        return label_mappings[0]
    return checkpoint_iteration(
        reduce(
            lambda acc, mapping: relabelled(mapping, "label", acc),
            reversed(label_mappings),
        ),
        *label_mappings,
    )


def relabelled(df: DataFrame, member_col: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in `member_col` with their labels, leaving unmatched ids unchanged."""
    joined_df = join_lookup(df, labels.toDF(member_col, "_label"), [member_col], "left")
    return joined_df.withColumn(member_col, coalesce("_label", member_col)).drop(
        "_label"
    )


def _min_by_hash(member: str) -> Column:
    return min_by(member, xxhash64(member))
