"""Test the physical plan properties that determine how the jobs scale."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from stratafold import Sources
from stratafold.models import (
    activity,
    actors,
    game_facts,
    graph,
    metrics,
    players,
    traffic,
)
from stratafold.parallel import run_in_parallel
from stratafold.scratch import scratch_scope, get_shared_folder, stage
from tests.support import get_physical_plan


@pytest.fixture
def sources(spark, tiny_folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield Sources(spark, tiny_folder)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


def test_player_scd2_history_is_built_with_one_shuffle(sources):
    snapshots = players.snapshots(sources.read("player_seasons"), 1996, 2022)
    plan = get_physical_plan(players.PLAYERS_SCD.runs(players.states(snapshots), 2021))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    assert get_scanned_columns(plan).isdisjoint(players.ATTRIBUTES)


def test_actor_history_does_not_collect_film_arrays(sources):
    snapshots = actors.snapshots(sources.read("actor_films"), 1970, 2021)
    plan = get_physical_plan(actors.ACTORS_SCD.runs(snapshots, 2021))
    assert "collect_list" not in plan
    assert get_scanned_columns(plan) == {"actor", "film_year", "rating"}


def test_fact_view_prunes_unneeded_columns(sources):
    details = sources.read("game_details")
    games = sources.read("games")
    plan = get_physical_plan(
        game_facts.FactView(details, games).select("dim_player_name")
    )
    assert get_scanned_columns(plan) == {
        *game_facts.GRAIN,
        "team_abbreviation",
        "player_name",
    }
    assert "partial_max" in plan


def test_daily_load_pushes_down_date_filter(sources):
    daily_events = traffic.filter_on_day(sources.read("web_events"), date(2023, 1, 31))
    plan = get_physical_plan(metrics.USER_ARRAYS.daily(daily_events))
    assert "GreaterThanOrEqual(event_time,2023-01-31" in plan
    assert "LessThan(event_time,2023-02-01" in plan
    assert get_scanned_columns(plan) == {"user_id", "event_time"}


def test_subsequent_daily_loads_do_not_shuffle_stored_snapshot(sources, warehouse):
    events = sources.read("web_events")
    user_model = activity.USERS
    day1, day2, day3 = traffic.days_between(date(2023, 1, 1), date(2023, 1, 3))
    user_model.seed(warehouse, events, day1)
    snapshot = user_model.load_day(warehouse, events, day2).read([day2])
    assert len(snapshot.inputFiles()) <= 8
    hits = traffic.hits(events, "user_id").withColumn(
        "user_id", col("user_id").cast("string")
    )
    assert (
        get_physical_plan(user_model.lists.step(snapshot, hits, day3)).count("Exchange")
        == 1
    )
    assert "Exchange" not in get_physical_plan(user_model.spec.violations(snapshot))
    assert not [
        table for table in sources.spark.catalog.listTables() if not table.isTemporary
    ]


def test_backfills_are_written_by_multiple_tasks(sources, warehouse):
    players_table = players.backfill(
        warehouse, sources.read("player_seasons"), 2020, 2022
    )
    actors_table = actors.backfill(warehouse, sources.read("actor_films"), 2019, 2021)
    assert all(
        len(table.read([2021]).inputFiles()) >= 4
        for table in (players_table, actors_table)
    )


def test_player_pairs_use_one_scan_and_no_join_for_normal_sized_games(sources):
    plan = get_physical_plan(graph.player_pairs(sources.read("game_details")))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_staged_results_remain_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_in_parallel(spark, stage, [spark.range(3), spark.range(4)])
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))
