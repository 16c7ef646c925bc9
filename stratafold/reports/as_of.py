"""Point-in-time player and traffic reports on a stored warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stratafold.models.activity import USERS
from stratafold.models.metrics import USER_ARRAYS
from stratafold.models.players import PLAYERS
from stratafold.models.snapshots import read_snapshot
from stratafold.reports import engagement, players
from stratafold.tables import MissingPeriod, Warehouse

REPORTS = (
    "lapsed_players",
    "star_first_latest_ratio",
    "player_history_unnest",
    "user_activity_masks",
    "metric_arrays_daily_totals",
)


def build_reports_as_of(
    spark: SparkSession, warehouse_path: str, season: int, day: date
) -> dict[str, DataFrame]:
    """Return the `REPORTS` as of the end of `season` and `day`, keyed by name.

    Reads one player snapshot, one user snapshot and the monthly arrays through `day`. No raw
    table is read and nothing is written. Raises `MissingPeriod` if a requested snapshot was
    never stored.
    """
    warehouse = Warehouse(spark, warehouse_path)
    player_snapshot = read_snapshot(warehouse.table(PLAYERS), season)
    reports = (
        players.filter_lapsed_players(player_snapshot),
        players.latest_to_first_points_ratio(player_snapshot),
        players.explode_history(player_snapshot),
        engagement.user_masks(read_snapshot(warehouse.table(USERS.spec), day)),
        _compute_daily_hits(warehouse, day),
    )
    return dict(zip(REPORTS, reports, strict=True))


def _compute_daily_hits(warehouse: Warehouse, end_date: date) -> DataFrame:
    """Sum daily hits through `end_date`. The other metrics are non-additive distinct counts."""
    table = warehouse.table(USER_ARRAYS.spec)
    if not table.exists:
        raise MissingPeriod(f"{table.spec.name} has not been loaded yet")
    arrays = table.read(
        month for month in table.partitions if month <= end_date.isoformat()
    )
    hit_arrays = arrays.where("metric_name = 'site_hits'").withColumn(
        "metric_array", col("metric_array").cast("array<bigint>")
    )
    totals = USER_ARRAYS.arrays.daily_totals(
        hit_arrays, "metric_array", by=["metric_name"]
    )
    return totals.where(col("day") <= end_date).toDF(
        "metric_name", "month_date", "hits"
    )
