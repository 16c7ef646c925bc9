"""Queries that profile the raw tables and ingest CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stratafold.models import deliveries
from stratafold.operators import profile
from stratafold.operators.unions import union_all
from stratafold.sources import Sources
from stratafold.tables import Table, Warehouse

# The period column that drives the incremental load of each yearly source.
PERIOD_COLUMNS = {
    "player_seasons": "season",
    "actor_films": "film_year",
    "games": "season",
}


def player_seasons_preview(spark: SparkSession, source_path: str) -> DataFrame:
    """Return the first 100 rows of `player_seasons`, ordered by player and season."""
    return profile.preview(
        Sources(spark, source_path).read("player_seasons"), ["player_name", "season"]
    )


def source_period_bounds(spark: SparkSession, source_path: str) -> DataFrame:
    """Return each yearly source's first and last period, which bound its cumulative loads."""
    sources = Sources(spark, source_path)
    return union_all(
        profile.get_period_bounds(sources.read(name), period_col).selectExpr(
            f"'{name}' AS source_name", "*"
        )
        for name, period_col in PERIOD_COLUMNS.items()
    )


def source_profile_approx(spark: SparkSession, source_path: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every column of the two large sources."""
    sources = Sources(spark, source_path)
    return union_all(
        profile.profile_columns(sources.read(name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("web_events", "game_details")
    )


def heavy_hitters_approx(spark: SparkSession, source_path: str) -> DataFrame:
    """Find the users, hosts and URLs that account for at least 0.5% of traffic, such as bots."""
    events = Sources(spark, source_path).read("web_events")
    return profile.find_heavy_hitters(
        events, ["user_id", "host", "url"], share=0.005, error=0.0004
    )


def teams_csv_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Load a headerless CSV of teams and flag each line as accepted or rejected."""
    lines = Sources(spark, source_path).read("team_lines")
    results = _union_accepted_and_rejected(
        *deliveries.load_team_lines(Warehouse.scratch(spark), lines)
    )
    return results.select("line_id", "accepted", *deliveries.TEAM_FIELDS)


def events_csv_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Load CSV files of hits by day and flag each line as accepted or rejected."""
    lines = Sources(spark, source_path).read("event_lines")
    results = _union_accepted_and_rejected(
        *deliveries.load_hit_lines(Warehouse.scratch(spark), lines)
    )
    return results.select("line_id", "file_name", "accepted", *deliveries.HIT_FIELDS)


def _union_accepted_and_rejected(
    target_table: Table, quarantine_table: Table
) -> DataFrame:
    accepted = target_table.read().withColumn("accepted", lit(True))
    rejected = quarantine_table.read().withColumn("accepted", lit(False))
    return accepted.unionByName(rejected, allowMissingColumns=True)
