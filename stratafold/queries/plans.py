"""Queries that run a complete load plan and return a summary of the result."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when, zeroifnull

from stratafold.functions.arrays import array_sum
from stratafold.models import activity, game_facts, graph, metrics, players, traffic
from stratafold.operators.graph.elements import parse_properties
from stratafold.operators.unions import union_all
from stratafold.parallel import run_in_parallel
from stratafold.plans.catch_up import WebModel, catch_up, get_web_models
from stratafold.plans.new_games import append_games
from stratafold.plans.purge import purge_users
from stratafold.plans.rebuild import MODELS, rebuild, reset_model
from stratafold.queries import PERIODS
from stratafold.reports.as_of import build_reports_as_of
from stratafold.scratch import stage
from stratafold.sources import Sources
from stratafold.tables import Table, Warehouse

DAY = PERIODS.snapshot_day
MONTH_START = DAY.replace(day=1)

# A user who accounts for more than this percentage of the event log is treated as a bot.
ROBOT_PERCENT = 5


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build all twelve model tables from the raw tables and return their row counts."""
    return rebuild(spark, folder, Warehouse.scratch(spark).path, PERIODS)


def warehouse_model_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse, reset the player model to another season range, and report the changes."""
    warehouse = Warehouse.scratch(spark)
    rebuild(spark, folder, warehouse.path, PERIODS)
    tables = list(map(warehouse.table, MODELS))
    periods = replace(PERIODS, first_season=2002, last_season=2023)
    reset_model(spark, folder, warehouse.path, players.PLAYERS.name, periods)
    season_exprs = {
        "players": "size(season_stats.season)",
        "players_scd": "end_season - start_season + 1",
    }

    def summarize_changes(before: Table) -> DataFrame:
        name = before.spec.name
        after = warehouse.table(before.spec)
        rows = after.read().selectExpr(
            "true AS is_after", f"{season_exprs.get(name, 0)} AS seasons"
        )
        return rows.union(before.read().selectExpr("false", "0")).selectExpr(
            f"'{name}' AS table_name",
            f"{after.version != before.version} AS rebuilt",
            "count_if(NOT is_after) AS rows_before",
            "count_if(is_after) AS rows_after",
            f"if({name in season_exprs}, coalesce(sum(seasons), 0), NULL) AS seasons_after",
        )

    return union_all(map(summarize_changes, tables))


def warehouse_reports_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Load three tables and union their point-in-time reports for an earlier season and day."""
    warehouse = Warehouse.scratch(spark)
    sources = Sources(spark, folder)
    seasons = sources.read("player_seasons")
    events = sources.read("web_events")
    loads = [
        lambda: players.backfill(
            warehouse, seasons, PERIODS.first_season, PERIODS.last_season
        ),
        lambda: activity.USERS.rebuild(warehouse, events, MONTH_START, DAY),
        lambda: metrics.USER_ARRAYS.seed(
            warehouse, events, metrics.USER_ARRAYS.latest_day(events)
        ),
    ]
    run_in_parallel(spark, lambda load: load(), loads)
    reports = build_reports_as_of(spark, warehouse.path, 2001, date(2023, 1, 3))
    column_mappings = {
        "lapsed_players": (
            "player_name",
            "current_season",
            "years_since_last_session",
            "NULL",
        ),
        "star_first_latest_ratio": (
            "player_name",
            "current_season",
            "NULL",
            "pts_performance",
        ),
        "player_history_unnest": ("player_name", "season", "NULL", "pts"),
        "user_activity_masks": ("user_id", "date", "conv(datelist_int, 2, 10)", "NULL"),
        "metric_arrays_daily_totals": ("metric_name", "month_date", "hits", "NULL"),
    }
    return union_all(
        reports[name].selectExpr(
            f"'{name}' AS report",
            f"{subject} AS subject",
            f"string({period}) AS period",
            f"bigint({int_expr}) AS whole_value",
            f"double({float_expr}) AS real_value",
        )
        for name, (subject, period, int_expr, float_expr) in column_mappings.items()
    )


def game_models_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the games in three batches and return the table totals after each batch."""
    warehouse = Warehouse.scratch(spark)
    games, details, teams = map(
        Sources(spark, folder).read, ("games", "game_details", "teams")
    )
    game_date = col("game_date_est")
    batch_col = when(game_date > DAY, 2).when(game_date >= MONTH_START, 1).otherwise(0)
    initial_details = details.join(games.where(batch_col > 0), "game_id", "left_anti")
    append_games(warehouse.path, games.where(batch_col == 0), initial_details, teams)
    totals = [_compute_game_totals(warehouse, 0)]
    for batch_id in (1, 2):
        new_games = games.where(batch_col == batch_id)
        append_games(
            warehouse.path, new_games, details.join(new_games, "game_id", "left_semi")
        )
        totals.append(_compute_game_totals(warehouse, batch_id))
    return union_all(totals)


def web_models_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Load three days into all web models in two runs, the first stopping partway through a day."""
    warehouse = Warehouse.scratch(spark, bucketed=True)
    sources = Sources(spark, folder)
    events = sources.read("web_events")
    devices = sources.read("devices")
    last_day = DAY + timedelta(days=2)
    catch_up(
        warehouse,
        events,
        devices,
        DAY,
        last_day,
        max_loads=len(get_web_models(devices)) + 2,
    )
    return catch_up(warehouse, events, devices, DAY, last_day)


def web_models_user_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five web models, purge bot users, and return the totals before and after."""
    warehouse = Warehouse.scratch(spark)
    sources = Sources(spark, folder)
    events = sources.read("web_events")
    models = get_web_models(sources.read("devices"))
    visits = stage(traffic.aggregate_daily_visits(events))

    def load_and_summarize(model: WebModel) -> DataFrame:
        if isinstance(model, metrics.ArrayModel):
            model.seed(warehouse, visits, model.latest_day(visits))
        else:
            model.rebuild(
                warehouse, visits, MONTH_START if model is activity.USERS else DAY, DAY
            )
        return _compute_web_totals(warehouse, model, "before")

    before = run_in_parallel(spark, load_and_summarize, models)
    purge_users(folder, warehouse.path, traffic.find_heavy_users(events, ROBOT_PERCENT))
    return union_all(
        [*before, *(_compute_web_totals(warehouse, model, "after") for model in models)]
    )


def _compute_game_totals(warehouse: Warehouse, batch_id: int) -> DataFrame:
    """Return row counts and point totals for the fact table and each vertex and edge type."""
    point_cols = (
        "pts_home",
        "pts_away",
        "total_points",
        "pts",
        "subject_points",
        "object_points",
    )
    facts, vertices, edges = (
        warehouse.table(spec).read()
        for spec in (game_facts.GAME_FACTS, graph.VERTICES, graph.EDGES)
    )
    elements = vertices.select("type", "properties").union(
        edges.select("edge_type", "properties")
    )
    points_expr = " + ".join(f"coalesce({name}, 0)" for name in point_cols)
    content_types = ("fact", *graph.VERTEX_TYPES, "plays_in", *graph.PAIR_EDGE_TYPES)
    return (
        parse_properties(elements, dict.fromkeys(point_cols, "bigint"))
        .selectExpr("type AS content", "1 AS row_count", f"{points_expr} AS points")
        .union(facts.selectExpr("'fact'", "1", "m_pts"))
        .union(warehouse.spark.sql(f"SELECT explode(array{content_types}), 0, 0"))
        .groupBy(lit(batch_id).alias("delivery"), "content")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "points")))
    )


def _compute_web_totals(
    warehouse: Warehouse, model: WebModel, stage_name: str
) -> DataFrame:
    """Return a web model's row count and its total active dates, hits or visitors."""
    if isinstance(model, metrics.ArrayModel):
        measures = list(map(array_sum, model.arrays.arrays))
    else:
        measures = [size(model.lists.dates)]
    total, visitors, *_ = *(zeroifnull(F.sum(measure)) for measure in measures), lit(
        None
    )
    df = warehouse.table(model.spec).read()
    return df.select(
        lit(model.spec.name).alias("table_name"),
        lit(stage_name).alias("stage"),
        count("*").alias("row_count"),
        total.alias("total"),
        visitors.cast("bigint").alias("visitors"),
    )
