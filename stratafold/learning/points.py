"""Prediction of each player's points per game in the next season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, percentile, zeroifnull

from stratafold.learning.linear import finite_or_null, fit_huber_regression
from stratafold.scratch import stage

GAMES_PER_SEASON = 82

# Typical season-over-season change in points per game.
TYPICAL_POINTS_CHANGE = 3

# Each feature is nearly linear over realistic values and saturates beyond them, so one outlier
# neither dominates the fit nor propagates to the player's later predictions.
FEATURES = {
    "1": 3,
    "tanh(latest / 40)": 10,
    "tanh((before - latest) / 10)": 3,
    "tanh((lately - latest) / 10)": 3,
    "tanh((lately - latest) / 10) * share_played": 3,
    "tanh((career - latest) / 10)": 3,
    "tanh(experience / 20)": 5,
    "tanh(experience / 3)": 2,
    "tanh(rebounds / 20)": 2,
    "tanh(assists / 20)": 2,
}


def predict_points(seasons: DataFrame, season: int) -> DataFrame:
    """Return predicted and actual points for players with `pts` in `season` and the one before.

    The baseline repeats the latest season. The model trains on all earlier pairs of consecutive
    seasons to learn how scoring regresses to the career level and changes with experience.
    """
    career_window = Window.partitionBy("player_name").orderBy("season")
    pts = finite_or_null(col("pts"))
    rolling_median = percentile(pts, 0.5).over(career_window.rowsBetween(-2, 0))
    feature_cols = {
        "latest": coalesce(pts, rolling_median),
        "before": coalesce(lag(pts).over(career_window), pts),
        "lately": rolling_median,
        "career": percentile(pts, 0.5).over(career_window),
        "share_played": expr(
            f"greatest(0, least(coalesce(gp / {GAMES_PER_SEASON}, 0.5), 1))"
        ),
        "experience": col("season").cast("bigint")
        - F.min("season").over(career_window),
        "rebounds": finite_or_null(col("reb")),
        "assists": finite_or_null(col("ast")),
    }
    examples = stage(
        seasons.where(f"pts IS NOT NULL AND season <= {season}")
        .select(
            "player_name",
            "pts",
            F.max("pts").over(career_window.rangeBetween(1, 1)).alias("label"),
            expr(f"season < {season - 1} AS is_training"),
            *(zeroifnull(value).alias(name) for name, value in feature_cols.items()),
        )
        .where("label IS NOT NULL")
    )
    prediction = fit_huber_regression(
        examples.where("is_training"), "latest", FEATURES, str(TYPICAL_POINTS_CHANGE)
    )
    return examples.where("NOT is_training").select(
        "player_name",
        col("pts").alias("previous_pts"),
        col("label").alias("actual_pts"),
        prediction.alias("predicted_pts"),
    )
