"""Incremental load of new games into the fact table and the property graph."""

from pyspark.sql import DataFrame

from stratafold.models import game_facts, graph
from stratafold.parallel import run_in_parallel
from stratafold.tables import Warehouse


def append_games(
    target_path: str,
    games: DataFrame,
    details: DataFrame,
    teams: DataFrame | None = None,
) -> None:
    """Load a batch of complete games, at any point in a season, into the target warehouse.

    Facts, game vertices and player-to-game edges are appended. Player vertices and pair edges are
    upserted using only their stored totals and the batch. Each table tracks its own loaded games,
    so replaying a batch or retrying after a partial failure adds only the missing data. The result
    matches a single full load regardless of how the games are batched.
    """
    warehouse = Warehouse(games.sparkSession, target_path)
    load_tasks = [
        lambda: graph.add_edges(warehouse, details),
        lambda: graph.add_vertices(warehouse, games, details, teams),
        lambda: game_facts.append(warehouse, details, games),
    ]
    run_in_parallel(warehouse.spark, lambda task: task(), load_tasks)
