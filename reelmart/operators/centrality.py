"""PageRank centrality for membership graphs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from reelmart.operators.graph import MembershipGraph
from reelmart.operators.grouping import union_by_name
from reelmart.sources.scratch import checkpoint_iteration


def influence(
    graph: MembershipGraph, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each member's degree (`teams`) and PageRank (`influence`), normalised to a mean of 1.

    The member-team-member random walk is reversible, so its linear system has real eigenvalues from
    1 - damping to 1, and Chebyshev iteration needs about a fifth as many steps as power iteration. It stops
    once the residual guarantees that every score is within `tolerance` of its limit.
    """
    reset_prob = 1 - damping
    degrees, n_members, n_memberships = graph.degrees()
    initial_score = reset_prob + damping * col("teams") * n_members / max(
        n_memberships, 1
    )
    state = degrees.withColumns({"score": initial_score, "step": lit(0.0)})
    checkpoint = degrees
    for momentum, gain in _chebyshev_steps(reset_prob, 1.0):
        contributions = graph.to_teams(
            state.selectExpr("member", "score / teams AS inflow")
        )
        inflows = graph.to_members(
            contributions.groupBy("team").agg(avg("inflow").alias("inflow"))
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("teams", "score", "step", "inflow")
        ]
        totals = union_by_name([state, inflows]).groupBy("member").agg(*sum_exprs)
        checkpoint = checkpoint_iteration(
            totals.selectExpr(
                "*", f"{reset_prob}D + {damping}D * inflow - score AS residual"
            ),
            checkpoint,
        )
        if _has_converged(checkpoint, reset_prob, tolerance):
            return checkpoint.selectExpr(
                "member", "teams", "score + residual AS influence"
            )
        step_expr = f"{momentum}D * step + {gain}D * residual"
        state = checkpoint.selectExpr(
            "member", "teams", f"score + {step_expr} AS score", f"{step_expr} AS step"
        )


def _chebyshev_steps(
    min_eigenvalue: float, max_eigenvalue: float
) -> Iterator[tuple[float, float]]:
    """Yield coefficients for the previous step and the residual indefinitely, given the eigenvalue range."""
    centre = (max_eigenvalue + min_eigenvalue) / 2
    radius = (max_eigenvalue - min_eigenvalue) / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        prev_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield prev_ratio * ratio, 2 * ratio / radius


def _has_converged(state: DataFrame, reset_prob: float, tolerance: float) -> bool:
    """Check whether the residuals bound every score's relative error by the tolerance.

    A residual of at most `reset_prob * e` everywhere causes a relative error of at most `e`. Any excess
    of at most `c` per team of a member adds an error of at most `c / reset_prob` per team.
    """
    uniform_error = 0.6 * tolerance
    excess, teams_per_score, min_score = state.selectExpr(
        f"max(greatest(abs(residual) - {reset_prob * uniform_error}D, 0) / teams)",
        "max(try_divide(teams, score))",
        "min(score)",
    ).first()
    if min_score is None:
        return True
    return (
        min_score > 0
        and uniform_error + excess / reset_prob * teams_per_score * (1 + tolerance)
        <= tolerance
    )
