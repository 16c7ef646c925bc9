"""Queries on games, box scores and teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stratafold.models import game_facts, players
from stratafold.operators.dedupe import find_duplicate_keys
from stratafold.queries import PERIODS
from stratafold.reports import box_scores, form, teams
from stratafold.sources import Sources
from stratafold.tables import Warehouse
from stratafold.tables.batches import append_valid_batches


def game_details_duplicate_keys(spark: SparkSession, source_path: str) -> DataFrame:
    """Find duplicate keys in the box scores."""
    return find_duplicate_keys(
        Sources(spark, source_path).read("game_details"), game_facts.GRAIN
    )


def game_facts_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Build the deduplicated fact table with its flags, minutes and measures."""
    return game_facts.load(
        Warehouse.scratch(spark), *_read_details_and_games(spark, source_path)
    ).read()


def game_facts_checked_append(spark: SparkSession, source_path: str) -> DataFrame:
    """Append valid monthly fact batches to a keyed table, replay them, and report stored counts."""
    table = Warehouse.scratch(spark).table(game_facts.DAILY_APPEARANCES)
    appearances = game_facts.daily_appearances(
        *_read_details_and_games(spark, source_path)
    )
    report = append_valid_batches(table, appearances)
    append_valid_batches(table, appearances)
    stored_counts = (
        table.read().groupBy(col("batch_month").alias("stored_month")).count()
    )
    return (
        report.join(stored_counts, expr("batch_month <=> stored_month"), "left")
        .withColumn("stored_rows", expr("coalesce(count, 0)"))
        .drop("stored_keys", *stored_counts.columns)
    )


def not_with_team_counts(spark: SparkSession, source_path: str) -> DataFrame:
    """Count the games in which a player was not with their team, by player name."""
    return box_scores.not_with_team_counts(_build_fact_view(spark, source_path))


def box_score_reconciliation(spark: SparkSession, source_path: str) -> DataFrame:
    """Reconcile each game's final score with its box score."""
    return box_scores.reconcile_scores(*_read_details_and_games(spark, source_path))


def game_facts_rollup(spark: SparkSession, source_path: str) -> DataFrame:
    """Aggregate the facts by player and team, by player and season, and by team."""
    return box_scores.rollup(_build_fact_view(spark, source_path))


def game_facts_scd_lookup(spark: SparkSession, source_path: str) -> DataFrame:
    """Join each fact to the player's SCD Type 2 row that was valid in the game's season."""
    seasons = Sources(spark, source_path).read("player_seasons")
    states = players.states(
        players.snapshots(seasons, PERIODS.first_season, PERIODS.last_season)
    )
    player_history = players.PLAYERS_SCD.runs(states, PERIODS.last_season)
    return box_scores.with_player_history(
        _build_fact_view(spark, source_path), player_history
    )


def team_absence_trends(spark: SparkSession, source_path: str) -> DataFrame:
    """Compute each team's player absence rates per season, for home and away games."""
    return box_scores.absence_trends(_build_fact_view(spark, source_path))


def season_top_scorers(spark: SparkSession, source_path: str) -> DataFrame:
    """Return the top ten scorers for each league and season."""
    teams_df = Sources(spark, source_path).read("teams")
    return box_scores.top_scorers(_build_fact_view(spark, source_path), teams_df)


def player_scoring_form(spark: SparkSession, source_path: str) -> DataFrame:
    """Compute each player's rolling average and streak of games above ten points, per game."""
    return form.scoring_form(_build_fact_view(spark, source_path))


def player_team_stints(spark: SparkSession, source_path: str) -> DataFrame:
    """Build an SCD Type 2 history of each player's team, with effective dates."""
    return form.team_stints(*_read_details_and_games(spark, source_path))


def team_season_standings(spark: SparkSession, source_path: str) -> DataFrame:
    """Rank teams by win rate within each league and season."""
    sources = Sources(spark, source_path)
    return teams.standings(sources.read("games"), sources.read("teams"))


def team_strength_ratings(spark: SparkSession, source_path: str) -> DataFrame:
    """Rate each season's teams by their results and strength of schedule."""
    return teams.strength_ratings(Sources(spark, source_path).read("games"))


def _read_details_and_games(
    spark: SparkSession, source_path: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources(spark, source_path)
    return sources.read("game_details"), sources.read("games")


def _build_fact_view(spark: SparkSession, source_path: str) -> game_facts.FactView:
    return game_facts.FactView(*_read_details_and_games(spark, source_path))
