"""Predict the probability that the home team wins a game."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unix_date, zeroifnull

from stratafold.learning.linear import fit_logistic_regression
from stratafold.reports.teams import team_game_results
from stratafold.scratch import stage

# Lookback window for recent form, roughly one season.
RECENT_DAYS = 200

# Additive smoothing: this many neutral games shrink the means of teams with little history to zero.
PRIOR_GAMES = 8

# Log odds of a home win before training: a small home advantage plus a term for point margin.
BASELINE = "0.3D + 0.04D * (recent_margin + overall_margin)"

FORM_FEATURES = {
    "recent_margin": 0.04,
    "overall_margin": 0.04,
    "recent_lead": 0.3,
    "overall_lead": 0.3,
}

_IS_VALID_GAME = """
    game_date_est IS NOT NULL AND season IS NOT NULL AND home_team_wins IN (0, 1)
    AND home_team_id IS NOT NULL AND visitor_team_id IS NOT NULL"""


def predict_winners(games: DataFrame, season: int) -> DataFrame:
    """Predict the home win probability of each game in `season`, training on earlier seasons.

    The features are the differences between the two teams' form as of the day before the game.
    """
    valid_games = games.where(_IS_VALID_GAME)
    form = _compute_pregame_form(valid_games)
    for side in ("home", "visitor"):
        side_form = form.toDF(f"{side}_team_id", "game_date_est", side)
        valid_games = valid_games.join(side_form, [f"{side}_team_id", "game_date_est"])
    examples = stage(
        valid_games.where(col("season") <= season).selectExpr(
            "game_id",
            "home_team_wins AS label",
            f"season < {season} AS is_training",
            *(f"home.{name} - visitor.{name} AS {name}" for name in FORM_FEATURES),
        )
    )
    probability = fit_logistic_regression(
        examples.where("is_training"), BASELINE, {"1": 0.3, **FORM_FEATURES}
    )
    return examples.where("NOT is_training").select(
        "game_id",
        expr("label = 1 AS home_won"),
        probability.alias("home_win_probability"),
    )


def _compute_pregame_form(games: DataFrame) -> DataFrame:
    """Compute smoothed mean margin and net wins per team and game date, using only earlier dates."""
    daily_totals = (
        team_game_results(games)
        .groupBy("team_id", "game_date_est")
        .agg(
            expr("count(*) AS games"),
            expr("sum(margin) AS margin"),
            expr("sum(if(won, 1, -1)) AS lead"),
        )
    )
    team_window = Window.partitionBy("team_id").orderBy(unix_date("game_date_est"))
    windows = {
        "recent": team_window.rangeBetween(-RECENT_DAYS, -1),
        "overall": team_window.rangeBetween(Window.unboundedPreceding, -1),
    }
    means = (
        zeroifnull(
            F.sum(metric).over(window) / (F.sum("games").over(window) + PRIOR_GAMES)
        ).alias(f"{period}_{metric}")
        for period, window in windows.items()
        for metric in ("margin", "lead")
    )
    return daily_totals.select("team_id", "game_date_est", struct(*means))
