"""Queries on the actor dimension, its SCD Type 2 history and the co-star network."""

from pyspark.sql import DataFrame, SparkSession

from stratafold.models import actors
from stratafold.models.credits import upsert_credits
from stratafold.queries import PERIODS
from stratafold.reports import actors as reports
from stratafold.reports import costars
from stratafold.sources import Sources
from stratafold.tables import Warehouse

FIRST = PERIODS.first_year
LAST = PERIODS.last_year


def actors_year_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Incrementally load the final year into the actor dimension, appending that year's films."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, source_path)
    actors.seed(warehouse, credits, LAST - 1)
    return actors.load_year(warehouse, credits, LAST).read([LAST])


def actors_backfill(spark: SparkSession, source_path: str) -> DataFrame:
    """Backfill all yearly snapshots of the actor dimension in one run."""
    return actors.backfill(
        Warehouse.scratch(spark), _read_credits(spark, source_path), FIRST, LAST
    ).read()


def actors_scd_backfill(spark: SparkSession, source_path: str) -> DataFrame:
    """Backfill the SCD Type 2 history of quality class and activity, excluding the final year."""
    snapshots = actors.snapshots(_read_credits(spark, source_path), FIRST, LAST - 1)
    return actors.ACTORS_SCD.backfill(
        Warehouse.scratch(spark), snapshots, LAST - 1
    ).read()


def actors_scd_year_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Merge the final year's stored snapshot into the SCD Type 2 table."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, source_path)
    actors.ACTORS_SCD.backfill(
        warehouse, actors.snapshots(credits, FIRST, LAST - 1), LAST - 1
    )
    snapshot = actors.seed(warehouse, credits, LAST).read()
    return actors.ACTORS_SCD.load(warehouse, snapshot, LAST).read([LAST])


def actors_scd_late_restatement(spark: SparkSession, source_path: str) -> DataFrame:
    """Restate the SCD history with late-arriving credits and return the removed and added rows."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, source_path)
    on_time_snapshots = actors.snapshots(
        credits.where(f"NOT {actors.IS_LATE}"), FIRST, LAST
    )
    actors.ACTORS_SCD.backfill(warehouse, on_time_snapshots, LAST)
    return actors.restate_history(warehouse, credits, FIRST, LAST)


def actor_credits_upsert(spark: SparkSession, source_path: str) -> DataFrame:
    """Upsert late credits into a keyed table of on-time credits, updating only votes and rating."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, source_path)
    upsert_credits(warehouse, credits.where(f"NOT {actors.IS_LATE}"))
    return upsert_credits(warehouse, credits.where(actors.IS_LATE)).read()


def actor_class_headcounts(spark: SparkSession, source_path: str) -> DataFrame:
    """Count the actors in each state per year and report their time in that state."""
    snapshots = actors.snapshots(_read_credits(spark, source_path), FIRST, LAST)
    return reports.class_headcounts(actors.ACTORS_SCD.runs(snapshots, LAST))


def actor_career_summary(spark: SparkSession, source_path: str) -> DataFrame:
    """Return each actor's career span, longest gap, films, vote-weighted rating and best film."""
    return reports.career_summary(_read_credits(spark, source_path))


def actor_rating_trend(spark: SparkSession, source_path: str) -> DataFrame:
    """Compare each actor's yearly ratings with their recent and career averages."""
    return reports.rating_trend(_read_credits(spark, source_path))


def actor_costar_edges(spark: SparkSession, source_path: str) -> DataFrame:
    """Build edges between actors who appear in the same film."""
    return costars.edges(_read_credits(spark, source_path))


def costar_distances(spark: SparkSession, source_path: str) -> DataFrame:
    """Compute shortest-path distances from the most prolific actor to every other actor."""
    return costars.distances_from_busiest(_read_credits(spark, source_path))


def costar_communities(spark: SparkSession, source_path: str) -> DataFrame:
    """Detect communities of actors who mostly work with each other."""
    return costars.communities(_read_credits(spark, source_path))


def _read_credits(spark: SparkSession, source_path: str) -> DataFrame:
    return Sources(spark, source_path).read("actor_films")
