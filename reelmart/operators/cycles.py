"""Find member pairs that share multiple teams, without generating every pair within each team.

Two members with two shared teams form a 4-cycle. Each cycle is found from its highest-degree vertex, using
two-hop paths to lower-ranked vertices (Chiba and Nishizeki, 1985). Each edge is therefore expanded only
through its lower-degree endpoint, which avoids a quadratic blowup on large teams and members of many teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelmart.operators.joins import join_lookup, hint_hash_join
from reelmart.operators.similarity import ROWS_PER_LANE, generate_candidate_pairs
from reelmart.session import partitions_for_row_count
from reelmart.sources.scratch import materialize


def find_member_pairs(memberships: DataFrame) -> DataFrame:
    """Return distinct (`team`, `member_a`, `member_b`) rows, where `member_a` < `member_b`.

    Pairs that share at least two teams appear with every shared team; most other pairs are omitted.
    `memberships` must be deduplicated and materialized. Each step is partitioned for its maximum output
    row count. The result is partitioned by pair, so grouping by pair needs no further shuffle.
    """
    edges = memberships
    for vertex_col in ("member", "team"):
        edges = join_lookup(
            edges,
            hint_hash_join(
                memberships.groupBy(vertex_col).agg(
                    count("*").alias(f"{vertex_col}_degree")
                )
            ),
            [vertex_col],
        )
    edges = materialize(edges.filter("member_degree > 1 AND team_degree > 1"))
    member_ranks_higher = "member_degree >= team_degree"
    team_ranks_higher = "team_degree > member_degree"
    edge_partitions, member_path_partitions, team_path_partitions = (
        _estimate_partition_counts(
            edges,
            "1",
            f"if({member_ranks_higher}, team_degree, 0)",
            f"if({team_ranks_higher}, member_degree, 0)",
        )
    )
    member_path_pairs = _build_two_hop_paths(
        edges, "member", "team", member_ranks_higher, edge_partitions
    ).selectExpr(
        "team", "least(top, other) AS member_a", "greatest(top, other) AS member_b"
    )
    member_groups = _find_shared_member_groups(
        _build_two_hop_paths(
            edges, "team", "member", team_ranks_higher, edge_partitions
        ),
        team_path_partitions,
    )
    group_partitions, group_pair_partitions = _estimate_partition_counts(
        member_groups, "1", "size DIV 2"
    )
    team_path_pairs = generate_candidate_pairs(
        member_groups, "circle", "size", "member", group_partitions
    )
    pairs = member_path_pairs.unionByName(
        team_path_pairs.select("circle.team", "member_a", "member_b")
    )
    return pairs.repartition(
        max(member_path_partitions, group_pair_partitions), "member_a", "member_b"
    ).distinct()


def _estimate_partition_counts(
    materialized_df: DataFrame, *fanout_exprs: str
) -> list[int]:
    """Estimate a partition count per step, given SQL for the step's maximum output rows per input row."""
    row_counts = materialized_df.selectExpr(
        *[f"nvl(sum({fanout}), 0)" for fanout in fanout_exprs]
    ).first()
    return [
        partitions_for_row_count(materialized_df.sparkSession, row_count)
        for row_count in row_counts
    ]


def _build_two_hop_paths(
    edges: DataFrame,
    endpoint_col: str,
    via_col: str,
    first_hop_filter: str,
    num_partitions: int,
) -> DataFrame:
    """Build paths from `top` through a lower-ranked vertex to a lower-ranked `other`, salting hot join keys."""
    num_salts = ceil(col(f"{via_col}_degree") / ROWS_PER_LANE)
    rank = struct(f"{endpoint_col}_degree", endpoint_col)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    first_hops = edges.filter(first_hop_filter).select(
        via_col, all_salts.alias("lane"), rank.alias("top")
    )
    second_hops = edges.select(
        via_col,
        pmod(xxhash64(endpoint_col), num_salts).alias("lane"),
        rank.alias("other"),
    )
    join_keys = [via_col, "lane"]
    paths = (
        first_hops.repartition(num_partitions, *join_keys)
        .join(second_hops.repartition(num_partitions, *join_keys), join_keys)
        .filter("other < top")
    )
    return paths.selectExpr(
        via_col, f"top.{endpoint_col} AS top", f"other.{endpoint_col} AS other"
    )


def _find_shared_member_groups(paths: DataFrame, num_partitions: int) -> DataFrame:
    """Materialize the member groups to pair: the intersection of each two teams, listed under both teams.

    Episodes of a series overlap heavily, which would produce many duplicate pairs. If a team's
    intersections contain more pairs than their union, the union becomes its only group instead.
    """
    overlap_size = count("*").over(Window.partitionBy("top", "other"))
    overlaps = (
        paths.repartition(num_partitions, "top", "other")
        .withColumn("size", overlap_size)
        .filter("size > 1")
    )
    overlaps = materialize(
        overlaps.selectExpr(
            "member", "size", "stack(2, top, other, other, top) AS (team, partner)"
        )
    )
    (overlap_partitions,) = _estimate_partition_counts(overlaps, "1")
    union_stats = (
        overlaps.repartition(overlap_partitions, "team", "member")
        .groupBy("team")
        .agg(count_distinct("member").alias("united"), F.sum("size").alias("pairs"))
    )
    group_members = join_lookup(
        overlaps,
        hint_hash_join(union_stats.filter("pairs >= united * united")),
        ["team"],
        "left",
    ).selectExpr(
        "member",
        "struct(team, nvl2(united, team, partner) AS partner) AS circle",
        "nvl(united, size) AS size",
    )
    return materialize(
        group_members.repartition(overlap_partitions, "member", "circle").distinct()
    )
