"""Graph metrics for players who appear in the same games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from stratafold.models.graph import deduplicate_appearances, get_named_appearances
from stratafold.operators.graph.components import connected_components
from stratafold.operators.graph.equilibrium import solve_scores
from stratafold.operators.graph.triangles import count_triangles
from stratafold.operators.joins import Links, lookup_join
from stratafold.operators.pairs import (
    DENSE_GROUP_THRESHOLD,
    generate_member_pairs,
    split_dense_groups,
)
from stratafold.scratch import stage

_ROSTER_KEYS = ["game_id", "team_abbreviation"]


def teammate_triangles(
    details: DataFrame, crowd_size: int = DENSE_GROUP_THRESHOLD
) -> DataFrame:
    """Return each player's degree, triangle count and clustering coefficient among teammates.

    Rosters with more than `crowd_size` players are aggregated without generating pairs, which
    gives the same result.
    """
    sparse_df, dense_df = split_dense_groups(
        _get_rosters(details), _ROSTER_KEYS, "player_id", crowd_size
    )
    if dense_df is not None:
        dense_df = dense_df.select("player_id", struct(*_ROSTER_KEYS), "player_name")
        dense_df = dense_df.toDF("id", "crowd", "part")
    edges = (
        generate_member_pairs(sparse_df, _ROSTER_KEYS, "player_id")
        .where("a.player_name != b.player_name")
        .selectExpr("a.player_id AS src", "b.player_id AS dst")
        .distinct()
    )
    return count_triangles(
        details.selectExpr("player_id AS id"), edges, dense_df
    ).selectExpr(
        "id AS player_id",
        "degree",
        "triangles",
        "if(degree < 2, 0, 2 * triangles / degree / (degree - 1)) AS clustering",
    )


def teammate_components(details: DataFrame) -> DataFrame:
    """Return the connected components of the teammate graph.

    A roster with at least two distinct names is connected, so an edge from each player to one
    representative gives the same components as an edge for every pair.
    """
    rosters = stage(_get_rosters(details))
    representatives = (
        rosters.groupBy(_ROSTER_KEYS)
        .agg(
            expr(
                "if(min(player_name) != max(player_name), min(player_id), NULL) AS dst"
            )
        )
        .where("dst IS NOT NULL")
    )
    edges = lookup_join(
        rosters.selectExpr(*_ROSTER_KEYS, "player_id AS src"),
        representatives,
        _ROSTER_KEYS,
        "inner",
    )
    players = details.selectExpr("player_id AS id").distinct()
    return connected_components(players, edges).withColumnRenamed("id", "player_id")


def rank(
    details: DataFrame, damping: float = 0.85, relative_error: float = 5e-4
) -> DataFrame:
    """Compute each player's PageRank, with edges weighted by the number of shared games.

    Pairs are never materialized: a player receives the sum of all contributions in a game, minus
    their own and those of players with the same name. Solving for score per unit of weight makes
    the linear system symmetric. If every residual is at most some fraction of its equation's
    constant term, that fraction also bounds every score's relative error.
    """
    appearances = stage(
        deduplicate_appearances(details, ["player_name"]).where(
            "player_name IS NOT NULL"
        )
    )
    members = stage(_build_signed_groups(appearances))
    group_keys = ["game_id", "namesake_of", "sign"]
    with Links(members, ["player_id"]) as by_player, Links(
        members, group_keys
    ) as by_group:

        def propagate(values: DataFrame) -> DataFrame:
            groups = by_player.join(values).groupBy(group_keys)
            sums = groups.agg(expr(f"{damping}D * sign * sum(value) AS value"))
            return by_group.join(sums).select("player_id", "value")

        # The sums include a player's own value `own_parts` times; the diagonal term offsets this.
        weights = stage(
            by_group.join(members.groupBy(group_keys).count())
            .groupBy("player_id")
            .agg(
                expr("sum(sign * (count - 1)) AS weight"),
                F.sum("sign").alias("own_parts"),
            )
            .where("weight > 0")
        )
        system = weights.selectExpr(
            "player_id",
            f"weight + {damping}D * own_parts AS diagonal",
            "0D AS score",
            f"1 - {damping}D AS residual",
        )
        unit_scores = solve_scores(
            system, ["player_id"], propagate, lambda _: relative_error * (1 - damping)
        )
    scores = weights.join(unit_scores, "player_id").selectExpr(
        "player_id", "weight * score AS score"
    )
    players = details.select("player_id").distinct()
    return players.join(scores, "player_id", "left").fillna({"score": 1 - damping})


def _get_rosters(details: DataFrame) -> DataFrame:
    return get_named_appearances(details).where("team_abbreviation IS NOT NULL")


def _build_signed_groups(appearances: DataFrame) -> DataFrame:
    """Return memberships with `sign` 1 for each game and -1 for each duplicate name within it."""
    name_keys = ["game_id", "player_name"]
    duplicate_names = (
        appearances.groupBy(name_keys)
        .agg(expr("if(count(*) > 1, min(player_id), NULL) AS namesake_of"))
        .where("namesake_of IS NOT NULL")
    )
    game_members = appearances.selectExpr(
        "player_id", "game_id", "0L AS namesake_of", "1 AS sign"
    )
    same_name_members = lookup_join(appearances, duplicate_names, name_keys, "inner")
    return game_members.union(
        same_name_members.selectExpr("player_id", "game_id", "namesake_of", "-1")
    )
