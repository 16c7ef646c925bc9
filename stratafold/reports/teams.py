"""Team results per season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, desc, expr, lit, struct

from stratafold.operators.graph.equilibrium import solve_scores
from stratafold.operators.joins import Links
from stratafold.scratch import stage

# Matches games with a known season, two distinct teams and a winner.
IS_DECIDED = "season IS NOT NULL AND home_team_id != visitor_team_id AND home_team_wins IN (0, 1)"


def get_team_leagues(teams: DataFrame) -> DataFrame:
    """Return the maximum league ID per team, excluding teams without a league."""
    teams_with_league = teams.where("league_id IS NOT NULL")
    return teams_with_league.groupBy("team_id").agg(
        F.max("league_id").alias("league_id")
    )


def team_game_results(games: DataFrame) -> DataFrame:
    """Unpivot games to one row per team: `team_id`, `opponent_id`, `at_home`, `won`, `margin`."""
    unpivot_expr = """
        stack(2,
              home_team_id, visitor_team_id, true, home_team_wins = 1, bigint(pts_home) - pts_away,
              visitor_team_id, home_team_id, false, home_team_wins = 0, bigint(pts_away) - pts_home)
        AS (team_id, opponent_id, at_home, won, margin)"""
    return games.selectExpr("season", "game_date_est", unpivot_expr)


def standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's record per season and its league rank by win share.

    Ranks are computed over the distinct win shares, which avoids sorting all of a league's teams.
    """
    records = (
        team_game_results(games.where(IS_DECIDED))
        .groupBy("season", "team_id")
        .agg(
            expr("count_if(won) AS wins"),
            expr("count_if(NOT won) AS losses"),
            expr("count_if(won AND at_home) AS home_wins"),
            expr("count_if(won) / count(*) AS win_share"),
            expr("coalesce(sum(margin), 0) AS point_margin"),
        )
        .join(get_team_leagues(teams), "team_id", "left")
        .withColumn("competition", struct("league_id", "season"))
    )
    preceding_window = (
        Window.partitionBy("competition")
        .orderBy(desc("win_share"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    share_counts = records.groupBy("competition", "win_share").count()
    ranked = records.join(
        share_counts.withColumn("league_rank", rank.cast("int")),
        share_counts.columns[:2],
    )
    metric_cols = (
        "wins",
        "losses",
        "home_wins",
        "win_share",
        "point_margin",
        "league_rank",
    )
    return ranked.select("season", "league_id", "team_id", *metric_cols)


def strength_ratings(games: DataFrame, relative_error: float = 5e-4) -> DataFrame:
    """Compute each team's Colley rating per season: its record adjusted for opponent strength.

    Each diagonal entry exceeds the total opponent weight by 2, so the error in any rating is at
    most half the largest residual.
    """
    matchups = stage(
        team_game_results(games.where(IS_DECIDED))
        .groupBy("season", "team_id", "opponent_id")
        .agg(count_if("won").alias("wins"), expr("count_if(NOT won) AS losses"))
    )
    keys = ["season", "team_id"]
    records = matchups.groupBy(keys).sum("wins", "losses").toDF(*keys, "wins", "losses")
    system = records.selectExpr(
        *keys,
        "2D + wins + losses AS diagonal",
        "0.5D AS score",
        "(wins - losses) / 2 AS residual"
    )
    with Links(matchups, keys) as opponents:

        def propagate(values: DataFrame) -> DataFrame:
            message_cols = (
                "opponent_id AS team_id",
                "value * (wins + losses) AS value",
            )
            return opponents.join(values).selectExpr("season", *message_cols)

        ratings = solve_scores(
            system,
            keys,
            propagate,
            lambda min_score: max(2 * relative_error * min_score, 1e-12),
        )
    return records.join(ratings.withColumnRenamed("score", "rating"), keys)
