"""Test building and loading the graph's vertex and edge tables."""

import json

import pytest
from pyspark.sql import DataFrameWriter

from stratafold import Sources, Table
from stratafold.models import graph
from tests.support import (
    get_physical_plan,
    make_source_df,
    rows_of,
    stopped_before_publishing,
)


@pytest.fixture
def details(spark, odd_folder):
    return Sources(spark, odd_folder).read("game_details")


@pytest.fixture
def games(spark, odd_folder):
    return Sources(spark, odd_folder).read("games")


def test_vertex_properties_preserve_nulls(spark):
    games = make_source_df(
        spark, "games", [{"game_id": 1, "visitor_team_id": 7, "pts_away": 80}]
    )
    [vertex] = graph.build_game_vertices(games).collect()
    assert json.loads(vertex.properties) == {
        "pts_home": None,
        "pts_away": 80,
        "winning team": 7,
    }


def test_player_pairs_compare_ids_numerically_and_ignore_duplicates(spark):
    player_stats = [(9, "X", 5), (9, "X", 5), (10, "X", 7), (11, "Y", None)]
    rows = [
        {
            "game_id": 1,
            "team_id": 1,
            "player_id": player_id,
            "player_name": str(player_id),
        }
        | {"team_abbreviation": team, "pts": pts}
        for player_id, team, pts in player_stats
    ]
    assert rows_of(graph.player_pairs(make_source_df(spark, "game_details", rows))) == [
        (10, 9, 1, 7, 5, "shares_team"),
        (11, 10, 1, None, 7, "plays_against"),
        (11, 9, 1, None, 5, "plays_against"),
    ]


def test_each_load_overwrites_only_its_own_edge_types(warehouse, details, games):
    plays_in_edges = rows_of(graph.load_plays_in(warehouse, details).read())
    graph.load_plays_on(warehouse, details, games)
    all_edges = rows_of(graph.load_pairs(warehouse, details).read())
    table = graph.load_plays_in(warehouse, details)
    assert table.partitions == set(graph.EDGE_TYPES)
    assert rows_of(table.read()) == all_edges
    assert rows_of(table.read(["plays_in"])) == plays_in_edges
    assert rows_of(graph.add_pairs(warehouse, details).read()) == all_edges


def test_season_load_before_data_arrives_and_reruns_match_rebuild(
    warehouse, details, games
):
    earlier_details = details.join(games.where("season = 2022"), "game_id", "left_anti")
    graph.load_edges(warehouse, earlier_details)
    assert graph.add_season_pairs(warehouse, earlier_details, games, 2022).isEmpty()
    first_result = rows_of(graph.add_season_pairs(warehouse, details, games, 2022))
    assert (
        rows_of(graph.add_season_pairs(warehouse, details, games, 2022)) == first_result
    )
    stored = warehouse.table(graph.EDGES).read(graph.PAIR_EDGE_TYPES)
    assert rows_of(stored) == rows_of(graph.build_pair_edges(details))


def test_partial_season_is_completed_exactly_once_after_interruption(
    warehouse, details, games
):
    missing_games = games.where("season = 2022 AND game_id % 2 = 0")
    graph.load_edges(warehouse, details.join(missing_games, "game_id", "left_anti"))
    with stopped_before_publishing(graph.EDGES.name, 2):
        graph.add_season_pairs(warehouse, details, games, 2022)
    for _ in range(2):
        totals = graph.add_season_pairs(warehouse, details, games, 2022)
    assert totals.where("new_games > num_games").isEmpty()
    stored = warehouse.table(graph.EDGES).read(graph.PAIR_EDGE_TYPES)
    assert rows_of(stored) == rows_of(graph.build_pair_edges(details))


def test_incremental_load_shuffles_only_incoming_pairs(
    spark, warehouse, no_broadcast, monkeypatch
):
    points_by_game = {
        1: {1: 4, 2: None, 3: None, 4: 1},
        2: {1: None, 2: 6, 3: None, 5: 2},
    }
    rows = [
        {"game_id": game_id, "team_id": n % 2, "player_id": n, "player_name": str(n)}
        | {"team_abbreviation": "XY"[n % 2], "pts": pts}
        for game_id, points_by_player in points_by_game.items()
        for n, pts in points_by_player.items()
    ]
    details = make_source_df(spark, "game_details", rows)
    plans = []

    def capture_plan_and_write(table, batch, *args, original_write=Table._new_batch):
        if table.spec is graph.EDGES:
            plans.append(get_physical_plan(batch))
        return original_write(table, batch, *args)

    graph.add_pairs(warehouse, details.where("game_id = 1"))
    monkeypatch.setattr(Table, "_new_batch", capture_plan_and_write)
    table = graph.add_pairs(warehouse, details)
    assert rows_of(table.read()) == rows_of(graph.build_pair_edges(details))
    [plan] = plans
    assert (
        plan.count("Bucketed: true")
        == plan.count("Exchange")
        == len(graph.PAIR_EDGE_TYPES)
    )


def test_full_load_deduplicates_game_details_once_for_all_edges(
    warehouse, details, monkeypatch
):
    expected = rows_of(
        graph.plays_in_edges(details).union(graph.build_pair_edges(details))
    )
    plans = []

    def capture_plan_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert rows_of(graph.load_edges(warehouse, details).read()) == expected
    assert sum(plan.count("partial_max(struct") for plan in plans) == 1
