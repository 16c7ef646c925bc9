"""Test the iterative graph jobs against brute-force references that enumerate every pair."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from stratafold.operators.graph.communities import propagate_labels
from stratafold.operators.graph.components import connected_components
from stratafold.queries import actors, games, graph
from stratafold.scratch import stage
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    sort_rows,
    rows_of,
    write_sources,
)


@pytest.fixture(params=["odd", "empty", "sample"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def count_shared_groups(members, memberships):
    """Count the groups each member shares with every other member."""
    groups = defaultdict(set)
    weights = {member: Counter() for member in members}
    for member, group in memberships:
        groups[group].add(member)
    for group in groups.values():
        for src, dst in permutations(group, 2):
            weights[src][dst] += 1
    return weights


def reference_costar_graph(folder):
    credits = (
        connect_duckdb(folder)
        .sql("SELECT DISTINCT actor, filmid FROM actor_films")
        .fetchall()
    )
    film_credits = [credit for credit in credits if credit[1] is not None]
    return count_shared_groups({actor for actor, _ in credits}, film_credits), Counter(
        a for a, _ in film_credits
    )


def reference_contact_weights(folder, teammates_only=False):
    game_details = connect_duckdb(folder).sql("""
        SELECT game_id, player_id, player_name, team_abbreviation
        FROM (SELECT DISTINCT ON (game_id, player_id) * FROM game_details
              ORDER BY ALL DESC NULLS LAST)""")
    players_by_game, weights = defaultdict(list), {}
    for game_id, *player_row in game_details.fetchall():
        players_by_game[game_id].append(player_row)
        weights[player_row[0]] = Counter()
    for players in players_by_game.values():
        for (src, src_name, src_team), (dst, dst_name, dst_team) in permutations(
            players, 2
        ):
            is_contact = None not in (src_name, dst_name) and src_name != dst_name
            if is_contact and (
                not teammates_only or (src_team is not None and src_team == dst_team)
            ):
                weights[src][dst] += 1
    return weights


def reference_bfs_levels(source, neighbours):
    visited = {source: (0, None)}
    frontier = [source]
    hops = 0
    while frontier:
        hops, next_level = hops + 1, {}
        for vertex in sorted(frontier):
            for neighbour in neighbours[vertex].keys() - visited.keys():
                next_level.setdefault(neighbour, (hops, vertex))
        visited.update(next_level)
        frontier = list(next_level)
    return visited


def reference_label_propagation(weights, steps):
    labels = {member: member for member in weights}
    for _ in range(steps):
        next_labels = {}
        for member, neighbours in weights.items():
            votes = Counter({labels[member]: 1})
            for neighbour, weight in neighbours.items():
                votes[labels[neighbour]] += weight
            next_labels[member] = min(
                (-count, label) for label, count in votes.items()
            )[1]
        labels = next_labels
    return labels


def test_distances(spark, folder):
    weights, film_counts = reference_costar_graph(folder)
    levels = (
        reference_bfs_levels(min(weights, key=lambda a: (-film_counts[a], a)), weights)
        if weights
        else {}
    )
    expected = [(actor, *levels.get(actor, (None, None))) for actor in weights]
    assert rows_of(actors.costar_distances(spark, folder)) == sort_rows(expected)


def test_distances_select_source_when_no_actor_has_films(spark, tmp_path):
    folder = write_sources(tmp_path, actor_films=[{"actor": "b"}, {"actor": "a"}])
    assert rows_of(actors.costar_distances(spark, folder)) == [
        ("a", 0, None),
        ("b", None, None),
    ]


def test_communities(spark, folder):
    labels = reference_label_propagation(reference_costar_graph(folder)[0], 10)
    sizes = Counter(labels.values())
    expected = [(actor, label, sizes[label]) for actor, label in labels.items()]
    assert rows_of(actors.costar_communities(spark, folder)) == sort_rows(expected)


def test_large_group_aggregation_matches_pairwise_label_propagation(spark):
    rng, members = Random(3), range(120)
    sizes = [25, 14, 9, 6, 5, 5, *[3] * 25, *[2] * 60]
    memberships = [
        (m, g) for g, size in enumerate(sizes) for m in rng.sample(members, size)
    ]
    memberships += [
        (member, 1000 + group) for member, group in memberships if group % 3 == 2
    ]
    labels = propagate_labels(
        make_df(spark, "member int", [(member,) for member in members]),
        stage(make_df(spark, "member int, group int", memberships)),
        steps=3,
        largest_paired_group=4,
    )
    expected = reference_label_propagation(count_shared_groups(members, memberships), 3)
    assert len(set(expected.values())) > 10
    assert dict(rows_of(labels)) == expected


def test_components(spark, folder):
    adjacency = reference_contact_weights(folder, teammates_only=True)
    components = {
        player: reference_bfs_levels(player, adjacency) for player in adjacency
    }
    expected = [
        (player, min(members), len(members)) for player, members in components.items()
    ]
    assert rows_of(graph.teammate_components(spark, folder)) == sort_rows(expected)


def test_long_chain_forms_single_component(spark):
    chain = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    components = connected_components(spark.range(2002), chain).drop("id").distinct()
    assert rows_of(components) == [(0, 2001), (2001, 1)]


def test_pagerank(spark, folder):
    weights = reference_contact_weights(folder)
    player_index = {player: i for i, player in enumerate(weights)}
    matrix = np.eye(len(player_index))
    for src, neighbours in weights.items():
        for dst, weight in neighbours.items():
            matrix[player_index[dst], player_index[src]] -= (
                0.85 * weight / neighbours.total()
            )
    scores = np.linalg.solve(matrix, np.full(len(player_index), 0.15)).tolist()
    actual = rows_of(graph.player_network_rank(spark, folder))
    assert_same_rows(actual, sort_rows(zip(player_index, scores)), tolerance=5e-4)


def test_strength_ratings(spark, folder):
    decided_games = connect_duckdb(folder).sql("""
        SELECT (season, if(home_team_wins = 1, home_team_id, visitor_team_id)) AS winner,
            (season, if(home_team_wins = 1, visitor_team_id, home_team_id)) AS loser
        FROM games
        WHERE season IS NOT NULL AND home_team_id <> visitor_team_id
            AND home_team_wins IN (0, 1)""")
    results = decided_games.fetchall()
    wins = Counter(game[0] for game in results)
    losses = Counter(game[1] for game in results)
    team_index = {team: i for i, team in enumerate(wins + losses)}
    matrix = 2 * np.eye(len(team_index))
    rhs = np.ones(len(team_index))
    for game in results:
        indices = [team_index[team] for team in game]
        matrix[np.ix_(indices, indices)] += [[1, -1], [-1, 1]]
        rhs[indices] += [0.5, -0.5]
    ratings = np.linalg.solve(matrix, rhs).tolist()
    expected = [
        (*team, wins[team], losses[team], ratings[i]) for team, i in team_index.items()
    ]
    actual = rows_of(games.team_strength_ratings(spark, folder))
    assert_same_rows(actual, sort_rows(expected), tolerance=5e-4)


def test_iterations_recover_from_executor_loss(spark, odd_folder, monkeypatch):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    test_distances(spark, odd_folder)
