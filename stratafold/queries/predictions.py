"""Queries that train a model and apply it to a holdout period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stratafold.learning import churn, embeddings, forecast, points, segments, winners
from stratafold.models import activity
from stratafold.queries import PERIODS
from stratafold.reports.audience import get_user_active_days
from stratafold.sources import Sources

DAY = PERIODS.snapshot_day


def user_churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recently active user's two-week churn probability and actual outcome."""
    active_days = get_user_active_days(Sources(spark, folder).read("web_events"))
    return churn.predict_churn(active_days, DAY - timedelta(days=churn.HORIZON_DAYS))


def user_activity_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by their daily activity over a month."""
    events = Sources(spark, folder).read("web_events")
    return segments.segment_users(activity.USERS.snapshots(events, DAY, DAY))


def host_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's forecast and actual daily hits over one week."""
    events = Sources(spark, folder).read("web_events")
    return forecast.forecast_hits(events, DAY - timedelta(days=7))


def player_points_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each returning player's predicted and actual points per game in the last season."""
    return points.predict_points(
        Sources(spark, folder).read("player_seasons"), PERIODS.last_season
    )


def game_winner_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home win probability and actual outcome for each game of the last season."""
    return winners.predict_winners(
        Sources(spark, folder).read("games"), PERIODS.last_season
    )


def graph_vertex_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an embedding vector and a 2D projection for every player, team and game."""
    tables = map(Sources(spark, folder).read, ("game_details", "games", "teams"))
    return embeddings.embed_vertices(*tables)
