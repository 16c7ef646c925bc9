"""Aggregations and data quality checks on the box score facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number

from stratafold.models.game_facts import (
    ABSENCE_CODES,
    GRAIN,
    Facts,
    FactView,
    select_unprefixed,
)
from stratafold.models.players import PLAYERS_SCD
from stratafold.operators.dedupe import deduplicate_by_max
from stratafold.operators.joins import lookup_join
from stratafold.reports.teams import get_team_leagues


def not_with_team_counts(facts: Facts) -> DataFrame:
    """Count the games marked "not with team" for each player name, in descending order."""
    return (
        facts.select("dim_player_name", "dim_not_with_team")
        .groupBy("dim_player_name")
        .agg(count_if("dim_not_with_team").alias("bailed_num"))
        .orderBy(desc("bailed_num"), "dim_player_name")
    )


def absence_trends(facts: Facts) -> DataFrame:
    """Compute absence counts and rates for listed players by team, season and home or away."""
    return (
        select_unprefixed(
            facts, ["team_id", "season", "is_playing_at_home", *ABSENCE_CODES]
        )
        .groupBy("team_id", "season", col("is_playing_at_home").alias("at_home"))
        .agg(
            count("*").alias("listed"),
            *(count_if(name).alias(name) for name in ABSENCE_CODES),
            expr(f"count_if({' OR '.join(ABSENCE_CODES)}) / count(*) AS absent_share"),
        )
    )


def rollup(facts: FactView) -> DataFrame:
    """Aggregate games, wins, points, rebounds and assists by player-team, player-season and team.

    The player-season and team levels can have several rows per game, so they are pre-aggregated
    by game. This counts distinct games without collecting their IDs.
    """
    measures = ("pts", "reb", "ast")
    key_cols = ("game_id", "team_id", "player_id", "season")
    df = select_unprefixed(facts, [*key_cols, "won"], measures)
    grouping_sets = [
        ["player_id", "team_id"],
        ["player_id", "season", "game_id"],
        ["team_id", "game_id"],
    ]
    level_expr = """
        CASE WHEN grouping(game_id) = 1 THEN 'player_team'
             WHEN grouping(team_id) = 1 THEN 'player_season'
             ELSE 'team'
        END AS level"""
    partial_totals = df.groupingSets(grouping_sets, *key_cols).agg(
        expr(level_expr),
        expr("if(grouping(game_id) = 1, count(*), 1) AS num_games"),
        expr(
            "if(grouping(game_id) = 1, count_if(won), least(count_if(won), 1)) AS wins"
        ),
        *(F.sum(name).alias(f"total_{name}") for name in measures),
    )
    total_cols = ("num_games", "wins", *(f"total_{name}" for name in measures))
    grouped = partial_totals.groupBy("level", "player_id", "team_id", "season")
    return grouped.agg(*(F.sum(name).alias(name) for name in total_cols))


def top_scorers(facts: Facts, teams: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top scorers per league and season. Each task shuffles only its local top N."""
    per_team = (
        select_unprefixed(facts, ["team_id", "season", "player_id"], ["pts"])
        .where("season IS NOT NULL AND pts IS NOT NULL")
        .groupBy("team_id", "season", "player_id")
        .agg(F.sum("pts").alias("pts"), count("*").alias("games"))
    )
    window = Window.partitionBy("league_id", "season").orderBy(
        desc("total_pts"), "player_id"
    )
    return (
        lookup_join(per_team, get_team_leagues(teams), ["team_id"], "inner")
        .groupBy("league_id", "season", "player_id")
        .agg(F.sum("pts").alias("total_pts"), F.sum("games").alias("num_games"))
        .withColumn("place", row_number().over(window))
        .where(col("place") <= top_n)
        .select("league_id", "season", "place", "player_id", "total_pts", "num_games")
        .withColumn("pts_per_game", expr("total_pts / num_games"))
    )


def with_player_history(facts: Facts, scd_df: DataFrame) -> DataFrame:
    """Left join each fact to the SCD2 player record that was valid in its season."""
    df = select_unprefixed(facts, [*GRAIN, "season", "player_name"])
    return PLAYERS_SCD.history.label(df, scd_df, "season").drop("player_name")


def reconcile_scores(details: DataFrame, games: DataFrame) -> DataFrame:
    """Compare each game's final score with its deduplicated box score totals and add a `status`."""
    by_game_team = deduplicate_by_max(details, GRAIN, ["pts"]).groupBy(
        "game_id", "team_id"
    )
    scores = (
        by_game_team.agg(F.sum("pts").alias("pts"))
        .join(games, "game_id", "full")
        .groupBy("game_id", "pts_home", "pts_away")
        .agg(
            expr("sum(pts) FILTER (WHERE team_id = home_team_id) AS box_home"),
            expr("sum(pts) FILTER (WHERE team_id = visitor_team_id) AS box_away"),
            count(games["game_id"]).alias("headers"),
            count("team_id").alias("sides"),
        )
    )
    status_expr = """
        CASE WHEN headers = 0 THEN 'unknown_game'
             WHEN sides = 0 THEN 'no_box_score'
             WHEN isnull(box_home - pts_home) OR isnull(box_away - pts_away) THEN 'incomplete'
             WHEN box_home != pts_home OR box_away != pts_away THEN 'mismatch'
             ELSE 'ok'
        END"""
    return scores.withColumn("status", expr(status_expr)).drop("headers", "sides")
