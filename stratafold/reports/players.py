"""Career reports built from the cumulative player snapshots and season records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc_nulls_first, expr

from stratafold.models.players import ATTRIBUTES
from stratafold.operators.cohorts import cohort_retention
from stratafold.operators.scd import Type2History

ATTRIBUTE_HISTORY = Type2History(
    ["player_name"], ["height", "college", "country"], "start_season", "end_season"
)


def filter_lapsed_players(
    snapshots: DataFrame, max_inactive_seasons: int = 4
) -> DataFrame:
    """Return snapshots of players inactive for more than `max_inactive_seasons` seasons."""
    return snapshots.where(
        col("years_since_last_session") > max_inactive_seasons
    ).select(
        "player_name",
        "current_scoring_class",
        "years_since_last_session",
        "season_stats",
        "current_season",
    )


def latest_to_first_points_ratio(
    snapshots: DataFrame, scoring_class: str = "star"
) -> DataFrame:
    """Return the ratio of latest to first-season points for one scoring class, highest first.

    Both seasons come from the snapshot's history array, so no aggregation is needed. If the first
    season has zero points, the denominator is 1.
    """
    first_and_latest = snapshots.where(
        col("current_scoring_class") == scoring_class
    ).selectExpr(
        "player_name",
        "current_season",
        "try_element_at(season_stats.pts, 1) AS old_stat_pts",
        "try_element_at(season_stats.season, 1) AS old_stat_season",
        "try_element_at(season_stats.pts, -1) AS latest_stat_pts",
        "try_element_at(season_stats.season, -1) AS latest_stat_season",
    )
    ratio = expr("latest_stat_pts / if(old_stat_pts = 0, 1, old_stat_pts)")
    return first_and_latest.withColumn("pts_performance", ratio).orderBy(
        desc_nulls_first("pts_performance"), "player_name", "current_season"
    )


def explode_history(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot's history into rows, with both the struct and its flattened fields."""
    exploded = snapshots.selectExpr(
        "player_name", "posexplode(season_stats) AS (place, stats)"
    )
    return exploded.selectExpr(
        "player_name", "place + 1 AS history_index", "stats AS season_stats", "stats.*"
    )


def find_attribute_mismatches(seasons: DataFrame, as_of: int) -> DataFrame:
    """Find attributes whose latest non-null value up to `as_of` differs from the all-time maximum.

    The incremental season load stores the latest value, while the backfill stores the maximum.
    """
    comparison_cols = (expr(f"""
            struct(max_by({name}, season) FILTER (WHERE {name} IS NOT NULL AND season <= {as_of})
                       AS load_value,
                   max({name}) AS backfill_value) AS {name}""") for name in ATTRIBUTES)
    return (
        seasons.groupBy("player_name")
        .agg(F.min("season").alias("debut"), *comparison_cols)
        .where(col("debut") <= as_of)
        .unpivot("player_name", list(ATTRIBUTES), "attribute_name", "both")
        .select("player_name", "attribute_name", "both.*")
        .where("load_value IS DISTINCT FROM backfill_value")
    )


def class_transitions(snapshots: DataFrame) -> DataFrame:
    """Count players per season and state transition, with their share of the source state."""
    state = "if(is_active, current_scoring_class, 'idle')"
    player_window = "PARTITION BY player_name ORDER BY current_season"
    transitions = snapshots.selectExpr(
        "current_season AS season",
        f"lag({state}, 1, 'new') OVER ({player_window}) AS from_state",
        f"{state} AS to_state",
    )
    counts = transitions.groupBy("season", "from_state", "to_state").agg(
        count("*").alias("players")
    )
    share = "players / sum(players) OVER (PARTITION BY season, from_state) AS share"
    return counts.selectExpr("*", share)


def debut_cohorts(seasons: DataFrame, last_season: int) -> DataFrame:
    """Return retention and average points by season for each debut cohort."""
    cohorts = cohort_retention(
        seasons, "player_name", "season", last_season, avg_pts=avg("pts")
    )
    return cohorts.withColumnsRenamed(
        {
            "cohort": "cohort_season",
            "periods_since": "seasons_since",
            "active": "active_players",
        }
    )
