"""The cumulative player dimension and the SCD Type 2 history of scoring class and activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stratafold.functions.tiers import TIER_LABELS, TierThresholds
from stratafold.models.snapshots import (
    BUILT_FOR,
    HistoryModel,
    load_next_period,
    recompute_yearly_snapshots,
    write_seed_partitions,
)
from stratafold.operators.cumulative import Cumulative
from stratafold.operators.scd import Type2History
from stratafold.session import get_shuffle_partitions
from stratafold.tables import Table, TableSpec, Warehouse

# Points per game above which a season is classified as star, good or average.
SCORING_TIERS = TierThresholds(star=20, good=15, average=10)

# Player attributes that are not specific to a season.
ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

PLAYERS = TableSpec(
    name="players",
    columns={
        "player_name": "string",
        **dict.fromkeys(ATTRIBUTES, "string"),
        "season_stats": "array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>",
        "current_scoring_class": "string",
        "years_since_last_session": "int",
        "current_season": "int",
        "is_active": "boolean",
    },
    key=("player_name", "current_season"),
    partition_by="current_season",
    labels={"current_scoring_class": TIER_LABELS},
    bucket_by=("player_name",),
    sort_by=("player_name",),
)

PLAYERS_SCD = HistoryModel(
    TableSpec(
        name="players_scd",
        columns={
            "player_name": "string",
            "scoring_class": "string",
            "is_active": "boolean",
            "start_season": "int",
            "end_season": "int",
            "current_season": "int",
        },
        key=("player_name", "start_season", "current_season"),
        partition_by="current_season",
        labels={"scoring_class": TIER_LABELS},
        sort_by=("player_name", "start_season"),
    ),
    Type2History(
        ["player_name"], ["scoring_class", "is_active"], "start_season", "end_season"
    ),
)

_CAREERS = Cumulative(
    ["player_name"], "season", history="season_stats", as_of="current_season"
)
_SEASON_STATS = "array(struct(season, gp, pts, reb, ast))"


def forward_fill_attributes(seasons: DataFrame) -> DataFrame:
    """Forward-fill null attributes from earlier seasons, matching incremental loads."""
    window = Window.partitionBy("player_name").orderBy("season")
    return seasons.withColumns(
        {name: F.last(name, True).over(window) for name in ATTRIBUTES}
    )


def with_max_attributes(seasons: DataFrame) -> DataFrame:
    """Set each attribute to its maximum across the player's seasons, matching the backfill."""
    window = Window.partitionBy("player_name")
    return seasons.withColumns({name: F.max(name).over(window) for name in ATTRIBUTES})


def snapshots(seasons: DataFrame, first: int, last: int) -> DataFrame:
    """Build player snapshots for seasons `first` to `last`, with histories starting at `first`.

    Players from earlier seasons are still included, with an empty history until they play again.
    """
    stats = expr(f"if(season >= {first}, {_SEASON_STATS}, array())")
    stats_df = with_max_attributes(seasons).withColumn("season_stats", stats)
    return _add_class_and_activity(_CAREERS.backfill(stats_df, first, last))


def snapshot_after_loads(seasons: DataFrame, season: int) -> DataFrame:
    """Build in one pass the snapshot that incremental loads through `season` would produce."""
    stats_df = forward_fill_attributes(seasons.where(col("season") <= season))
    stats_df = stats_df.withColumn("season_stats", expr(_SEASON_STATS))
    return _add_class_and_activity(_CAREERS.backfill(stats_df, season, season))


def build_next_snapshot(
    previous_df: DataFrame, seasons: DataFrame, season: int
) -> DataFrame:
    """Build the snapshot for `season` from the previous snapshot and the new season's rows."""
    current_df = seasons.where(col("season") == season).selectExpr(
        "player_name", *ATTRIBUTES, f"{_SEASON_STATS} AS season_stats"
    )
    return _add_class_and_activity(
        _CAREERS.step(previous_df, current_df, season, carried=ATTRIBUTES)
    )


def states(players: DataFrame) -> DataFrame:
    """Select the snapshot columns tracked by the SCD Type 2 history."""
    return players.selectExpr(
        "player_name",
        "current_scoring_class AS scoring_class",
        "is_active",
        "current_season",
    )


def backfill(warehouse: Warehouse, seasons: DataFrame, first: int, last: int) -> Table:
    """Overwrite the players table with the snapshots for seasons `first` to `last`."""
    table = warehouse.table(PLAYERS)
    # Snapshots far outnumber the input rows, so set the partition count explicitly.
    partitioned_df = seasons.repartitionByRange(
        get_shuffle_partitions(warehouse.spark), "player_name"
    )
    table.replace(snapshots(partitioned_df, first, last), {BUILT_FOR: [first, last]})
    return table


def seed(warehouse: Warehouse, seasons: DataFrame, season: int) -> Table:
    """Write one snapshot of all seasons through `season`, as a baseline for incremental loads."""
    return write_seed_partitions(
        warehouse.table(PLAYERS), snapshot_after_loads(seasons, season), [season]
    )


def load_season(warehouse: Warehouse, seasons: DataFrame, season: int) -> Table:
    """Load the snapshot for `season`, reading only the previous snapshot and that season's rows."""
    return load_next_period(
        warehouse,
        PLAYERS,
        season,
        step=lambda previous_df: build_next_snapshot(previous_df, seasons, season),
        seed=lambda: snapshot_after_loads(seasons, season),
    )


def restate(warehouse: Warehouse, seasons: DataFrame) -> Table:
    """Recompute all stored snapshots and SCD rows of the given players from all their seasons."""
    table = warehouse.table(PLAYERS)
    restated_df = recompute_yearly_snapshots(
        table,
        backfill=lambda first, last: snapshots(seasons, first, last),
        seed=lambda season: snapshot_after_loads(seasons, season),
        step=lambda previous_df, season: build_next_snapshot(
            previous_df, seasons, season
        ),
    )
    table.upsert(restated_df, by=["player_name"])
    if versions := PLAYERS_SCD.versions(warehouse.table(PLAYERS_SCD.spec)):
        first = PLAYERS_SCD.first_period(warehouse, PLAYERS)
        PLAYERS_SCD.restate(warehouse, states(snapshots(seasons, first, versions[-1])))
    return table


def _add_class_and_activity(df: DataFrame) -> DataFrame:
    """Derive class and activity from the last season played; inactive players keep their class."""
    latest_stats = expr("try_element_at(season_stats, -1)")
    years_inactive = col("current_season") - latest_stats["season"]
    derived_cols = {
        "current_scoring_class": SCORING_TIERS.classify(latest_stats["pts"]),
        "years_since_last_session": years_inactive,
        "is_active": years_inactive == 0,
    }
    return PLAYERS.conform(df.withColumns(derived_cols))
