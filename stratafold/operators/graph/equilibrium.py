"""Solver for scores that depend linearly on neighbouring scores, such as ranks and ratings."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stratafold.scratch import StagedResult, stage_with_totals

MAX_ITERATIONS = 1000

_VECTOR_COLUMNS = ("diagonal", "score", "residual", "direction", "effect")


def solve_scores(
    system: DataFrame,
    keys: Sequence[str],
    send_messages: Callable[[DataFrame], DataFrame],
    tolerance: Callable[[float], float],
) -> DataFrame:
    """Solve diagonal * score = constant + sum of incoming messages for each vertex's `score`.

    `system` has each vertex's `keys`, `diagonal`, initial `score` and initial `residual` (right-hand
    side minus left-hand side). `send_messages` maps one `value` per vertex to the `value`s that
    vertices receive, zero or more each. Edge weights must be symmetric, and the system must be
    positive definite.

    Uses the Chronopoulos and Gear (1989) variant of the conjugate gradient method, which needs
    one job per iteration and far fewer iterations than fixed-point iteration. It stops when no
    absolute residual exceeds `tolerance(smallest absolute score)`.
    """
    state = _propagate_residuals(
        system.selectExpr("*", "0D AS direction", "0D AS effect"), keys, send_messages
    )
    prev_norm_sq = prev_alpha = None
    for _ in range(MAX_ITERATIONS):
        totals = state.totals
        if not totals["size"] or totals["worst"] <= tolerance(totals["smallest"]):
            return state.rows.select(*keys, "score")
        norm_sq = totals["size"]
        curvature = totals["curvature"]
        beta = 0.0
        if prev_norm_sq is not None:
            beta = norm_sq / prev_norm_sq
            curvature -= beta * norm_sq / prev_alpha
        alpha = norm_sq / curvature
        next_state = _propagate_residuals(
            _apply_cg_step(state.rows, keys, beta, alpha), keys, send_messages
        )
        state.folder.discard()
        state = next_state
        prev_norm_sq = norm_sq
        prev_alpha = alpha
    raise ArithmeticError(f"scores did not settle in {MAX_ITERATIONS} iterations")


def _apply_cg_step(
    state: DataFrame, keys: Sequence[str], beta: float, alpha: float
) -> DataFrame:
    """Update the search `direction` and step along it. `effect` is the system matrix times it."""
    direction = f"(residual / diagonal + {beta!r}D * direction)"
    effect = f"(residual - received + {beta!r}D * effect)"
    return state.selectExpr(
        *keys,
        "diagonal",
        f"score + {alpha!r}D * {direction} AS score",
        f"residual - {alpha!r}D * {effect} AS residual",
        f"{direction} AS direction",
        f"{effect} AS effect",
    )


def _propagate_residuals(
    state: DataFrame,
    keys: Sequence[str],
    send_messages: Callable[[DataFrame], DataFrame],
) -> StagedResult:
    """Send preconditioned residuals along the edges and compute the totals for the next step size."""
    messages = send_messages(state.selectExpr(*keys, "residual / diagonal AS value"))
    state_aggs = (expr(f"max({name}) AS {name}") for name in _VECTOR_COLUMNS)
    aggregated = (
        state.unionByName(messages, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*state_aggs, expr("coalesce(sum(value), 0) AS received"))
    )
    return stage_with_totals(
        aggregated,
        size="sum(residual * residual / diagonal)",
        curvature="sum((residual - received) * residual / diagonal)",
        worst="max(abs(residual))",
        smallest="min(abs(score))",
    )
