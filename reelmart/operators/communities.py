"""Community detection by weighted label propagation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from reelmart.operators.graph import MembershipGraph, relabelled
from reelmart.operators.joins import join_lookup
from reelmart.sources.scratch import materialize, checkpoint_iteration

log = logging.getLogger(__name__)

# Votes are scaled to integers so that totals do not depend on summation order.
VOTE_SCALE = 10_000
# A member's vote weight grows with degree up to this many teams and then decays, without ever reaching zero.
EXPERIENCED_TEAM_COUNT = 20


def detect_communities(
    graph: MembershipGraph, max_passes: int = 30, min_stable_fraction: float = 0.99
) -> tuple[DataFrame, bool]:
    """Return a community `label` per member, and whether label propagation converged.

    Each member starts with a unique label. In each pass, teams adopt the label with the most member votes,
    members adopt the most common label among their teams, and communities that formed in two halves are merged.
    Every membership votes, but hubs are down-weighted so that they do not collapse the graph into one community.
    The labels converge once `min_stable_fraction` of the members keep their label through a pass.
    """
    degrees, n_members, _ = graph.degrees()
    votes_expr = f"ceil({VOTE_SCALE} * sqrt(teams) / (1 + teams / {EXPERIENCED_TEAM_COUNT})) AS votes"
    state = degrees.selectExpr("member", "member AS label", votes_expr)
    n_stable = 0
    for _ in range(max_passes):
        state = _propagate_labels(graph, state)
        n_stable = state.filter("label = earlier").count()
        if n_stable >= min_stable_fraction * n_members:
            return state.select("member", "label"), True
    log.warning(
        "%d of %d members still changed their community in pass %d",
        n_members - n_stable,
        n_members,
        max_passes,
    )
    return state.select("member", "label"), False


def _propagate_labels(graph: MembershipGraph, state: DataFrame) -> DataFrame:
    team_votes = (
        graph.to_teams(state)
        .groupBy("team", "label")
        .agg(F.sum("votes").alias("weight"))
    )
    candidates = graph.to_members(_max_weight_labels(team_votes, "team"))
    candidates = materialize(
        candidates.groupBy("member", "label").agg(count("*").alias("weight"))
    )
    labels = _max_weight_labels(candidates, "member").join(
        state.selectExpr("member", "votes", "label AS earlier"), "member"
    )
    return checkpoint_iteration(
        relabelled(labels, "label", _find_merge_targets(candidates, labels)),
        state,
        candidates,
    )


def _max_weight_labels(weights: DataFrame, group_key: str) -> DataFrame:
    return weights.groupBy(group_key).agg(
        expr("max_by(label, struct(weight, xxhash64(label))) AS label")
    )


def _find_merge_targets(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a merge `target` for each community linked to a neighbour by at least a third of its internal weight."""
    partners = (
        candidates.join(labels.withColumnRenamed("label", "own"), "member")
        .groupBy("own", "label")
        .agg(expr("sum(weight * votes) AS strength"))
        .groupBy("own")
        .agg(
            expr("max(if(label = own, strength, 0)) AS inner_strength"),
            expr("max(struct(strength, label)) FILTER (WHERE label <> own) AS closest"),
        )
        .filter("closest.strength * 3 >= inner_strength")
        .selectExpr("own AS label", "closest.label AS partner")
    )
    two_hops = join_lookup(
        partners, partners.toDF("partner", "onward"), ["partner"], "left"
    )
    return two_hops.selectExpr(
        "label",
        "if(onward = label, least(label, partner), nvl(onward, partner)) AS target",
    )
