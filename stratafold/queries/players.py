"""Queries on the player dimension and its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from stratafold.models import players
from stratafold.models.corrections import apply_corrections
from stratafold.operators.upsert import with_upsert_outcome
from stratafold.queries import PERIODS
from stratafold.reports import players as reports
from stratafold.sources import Sources
from stratafold.tables import Warehouse

FIRST = PERIODS.first_season
LAST = PERIODS.last_season


def players_season_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the last season into the player dimension, carrying inactive players forward."""
    warehouse = Warehouse.scratch(spark)
    seasons = _read_seasons(spark, folder)
    players.seed(warehouse, seasons, LAST - 1)
    return players.load_season(warehouse, seasons, LAST).read([LAST])


def players_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every season's snapshot of the player dimension in one run."""
    return players.backfill(
        Warehouse.scratch(spark), _read_seasons(spark, folder), FIRST, LAST
    ).read()


def players_scd_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the SCD2 history of scoring class and activity through the second-to-last season."""
    states = players.states(
        players.snapshots(_read_seasons(spark, folder), FIRST, LAST - 1)
    )
    return players.PLAYERS_SCD.backfill(
        Warehouse.scratch(spark), states, LAST - 1
    ).read()


def players_scd_season_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the last season's stored snapshot into the SCD2 table."""
    warehouse = Warehouse.scratch(spark)
    seasons = _read_seasons(spark, folder)
    snapshots = players.snapshots(seasons, FIRST, LAST)
    players.PLAYERS_SCD.backfill(warehouse, players.states(snapshots), LAST - 1)
    dimension = warehouse.table(players.PLAYERS)
    dimension.replace_partitions(snapshots.where(col("current_season") == LAST), [LAST])
    return players.PLAYERS_SCD.load(
        warehouse, players.states(dimension.read()), LAST
    ).read([LAST])


def players_scd_late_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Apply late corrections and return each snapshot with its SCD2 range and upsert `outcome`."""
    warehouse = Warehouse.scratch(spark)
    seasons = _read_seasons(spark, folder)
    before = players.backfill(warehouse, seasons, FIRST, LAST).read()
    for as_of in (LAST - 1, LAST):
        players.PLAYERS_SCD.backfill(warehouse, players.states(before), as_of)
    corrections = Sources(spark, folder).read("player_season_corrections")
    after = apply_corrections(warehouse, seasons, corrections).read()

    range_cols = ["start_season", "end_season"]
    key_cols = list(players.PLAYERS.key)
    exploded_season = explode(sequence(*range_cols)).alias("current_season")
    scd_df = warehouse.table(players.PLAYERS_SCD.spec).read([LAST])
    # Force a sort-merge join: Spark estimates the size from the small SCD2 table, but the
    # exploded result has one row per snapshot row.
    scd_by_season = scd_df.select("player_name", exploded_season, *range_cols).hint(
        "merge"
    )
    return (
        with_upsert_outcome(after, before, key_cols)
        .join(scd_by_season, key_cols, "left")
        .select(*after.columns, *range_cols, "outcome")
    )


def lapsed_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshots in which a player has been inactive for more than four seasons."""
    return reports.filter_lapsed_players(_build_covered_snapshots(spark, folder))


def star_first_latest_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of latest-season to first-season points for each star player snapshot."""
    return reports.latest_to_first_points_ratio(_build_covered_snapshots(spark, folder))


def player_history_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the last snapshot's nested season histories into rows."""
    snapshot = players.snapshot_after_loads(_read_covered_seasons(spark, folder), LAST)
    return reports.explode_history(snapshot)


def players_load_backfill_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributes that would differ between the incremental load and the backfill."""
    return reports.find_attribute_mismatches(_read_seasons(spark, folder), LAST)


def player_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD2 history of height, college and country directly from the sparse season rows."""
    return reports.ATTRIBUTE_HISTORY.build(_read_seasons(spark, folder), "season")


def player_class_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each season's transitions between scoring classes and in and out of inactivity."""
    return reports.class_transitions(_build_covered_snapshots(spark, folder))


def player_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute player retention and scoring for each debut-season cohort."""
    return reports.debut_cohorts(_read_covered_seasons(spark, folder), LAST)


def _read_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return Sources(spark, folder).read("player_seasons")


def _read_covered_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return _read_seasons(spark, folder).where(f"season BETWEEN {FIRST} AND {LAST}")


def _build_covered_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return players.snapshots(_read_covered_seasons(spark, folder), FIRST, LAST)
