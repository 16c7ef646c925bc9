"""Test that vectors are sent once per edge block and that block size does not affect embeddings."""

import numpy as np
import pytest

from stratafold.learning import embeddings
from tests.support import make_source_df, rows_of

TEAMS, ROSTER, GAMES = 2, 10, 20
VERTEX_COUNT = TEAMS + TEAMS * ROSTER + GAMES
EDGE_COUNT = VERTEX_COUNT + 2 * TEAMS * (GAMES * ROSTER + ROSTER + GAMES)


@pytest.fixture
def league(spark):
    details = [
        {"game_id": game_id, "team_id": player_id % TEAMS, "player_id": player_id}
        for game_id in range(GAMES)
        for player_id in range(TEAMS * ROSTER)
    ]
    games = [
        {"game_id": game_id, "home_team_id": 0, "visitor_team_id": 1}
        for game_id in range(GAMES)
    ]
    tables = {"game_details": details, "games": games, "teams": [{"team_id": 0}]}
    return embeddings._build_adjacency(
        *(make_source_df(spark, name, rows) for name, rows in tables.items())
    )


def test_routing_sends_vector_once_per_team_and_covers_all_edges(league):
    route_counts = embeddings._build_routing_table(league).selectExpr(
        "count(*)", "sum(size(targets))"
    )
    assert rows_of(route_counts) == [(VERTEX_COUNT + GAMES, EDGE_COUNT)]


def test_splitting_large_team_blocks_preserves_embeddings(league, monkeypatch):
    def compute_vectors(routes):
        rows = (
            embeddings._compute_fastrp_embeddings(routes, 4)
            .rows.orderBy("kind", "id")
            .collect()
        )
        return np.array([[row.degree, *row.embedding] for row in rows])

    expected = compute_vectors(embeddings._build_routing_table(league))
    monkeypatch.setattr(embeddings, "MAX_BLOCK_LINKS", 100)
    split_routes = embeddings._build_routing_table(league)
    assert split_routes.select("block").distinct().count() >= EDGE_COUNT / 100
    assert np.allclose(compute_vectors(split_routes), expected, rtol=0, atol=1e-6)
