"""Reports on each player's games in chronological order: scoring form and team stints."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    first,
    lag,
    reverse,
    row_number,
    struct,
)

from stratafold.models.game_facts import Facts, select_unprefixed
from stratafold.operators.scan import with_running_state


def scoring_form(
    facts: Facts, window_size: int = 10, streak_threshold: int = 10
) -> DataFrame:
    """Return the player's rolling average points, career total and streak at each game.

    A streak counts consecutive games with more than `streak_threshold` points. Games with a null
    date or null points are excluded.
    """

    def summarize(rows: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        state = struct(
            "games",
            F.sum("pts").over(running_window).alias("points"),
            expr(f"max(if(pts > {streak_threshold}, NULL, games))")
            .over(running_window)
            .alias("last_miss"),
            collect_list("pts")
            .over(window.rowsBetween(1 - window_size, 0))
            .alias("recent"),
        )
        return rows.withColumn("games", row_number().over(window)).withColumn(
            "state", state
        )

    def combine(earlier: Column, later: Column) -> Column:
        later_miss_position = earlier["games"] + later["last_miss"]
        newest_first = reverse(concat(earlier["recent"], later["recent"]))
        return struct(
            (earlier["games"] + later["games"]).alias("games"),
            (earlier["points"] + later["points"]).alias("points"),
            coalesce(later_miss_position, earlier["last_miss"]).alias("last_miss"),
            reverse(F.slice(newest_first, 1, window_size)).alias("recent"),
        )

    player_games = select_unprefixed(
        facts, ["player_id", "game_id", "team_id", "game_date"], ["pts"]
    )
    valid_games = player_games.where("game_date IS NOT NULL AND pts IS NOT NULL")
    order_cols = ["game_date", "game_id", "team_id"]
    return with_running_state(
        valid_games, ["player_id"], order_cols, summarize, combine
    ).selectExpr(
        *valid_games.columns,
        "aggregate(state.recent, 0L, (total, one) -> total + one) / size(state.recent) AS form_pts",
        "state.points AS career_pts",
        "state.games - coalesce(state.last_miss, 0) AS streak",
    )


def team_stints(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build a dated SCD2 history of each player's team, one row per stint of consecutive games."""
    appearances = (
        details.groupBy("player_id", "game_id")
        .agg(F.max("team_id").alias("team_id"))
        .join(games.where("game_date_est IS NOT NULL"), "game_id")
        .selectExpr("player_id", "game_date_est AS game_date", "game_id", "team_id")
    )
    order_cols = ["game_date", "game_id"]
    return (
        with_running_state(
            appearances,
            ["player_id"],
            order_cols,
            _summarize_team_changes,
            _combine_team_changes,
        )
        .groupBy("player_id", expr("CAST(state.moves + 1 AS INT) AS stint"), "team_id")
        .agg(
            F.min("game_date").alias("start_date"),
            F.max("game_date").alias("end_date"),
            count("*").alias("num_games"),
            bool_or("is_last").alias("is_latest"),
        )
    )


def _summarize_team_changes(rows: DataFrame, window: WindowSpec) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    state = struct(
        first("team_id").over(running_window).alias("first_team"),
        col("team_id").alias("last_team"),
        count_if("moved").over(running_window).alias("moves"),
    )
    team_changed = lag("team_id").over(window) != col("team_id")
    return rows.withColumn("moved", team_changed).withColumn("state", state)


def _combine_team_changes(earlier: Column, later: Column) -> Column:
    changed_at_boundary = (earlier["last_team"] != later["first_team"]).cast("int")
    return struct(
        earlier["first_team"].alias("first_team"),
        later["last_team"].alias("last_team"),
        (earlier["moves"] + changed_at_boundary + later["moves"]).alias("moves"),
    )
