"""Queries on the property graph and the player network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stratafold.models import graph
from stratafold.operators.graph.elements import parse_properties
from stratafold.queries import PERIODS
from stratafold.reports import player_contacts, player_network
from stratafold.reports.graph import best_points_by_name, find_integrity_violations
from stratafold.sources import Sources
from stratafold.tables import Warehouse


def graph_vertices_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Load games, players and teams as vertices, and parse their properties into columns."""
    source_dfs = map(
        Sources(spark, source_path).read, ("games", "game_details", "teams")
    )
    vertices = graph.load_vertices(Warehouse.scratch(spark), *source_dfs).read()
    properties = {
        **graph.GAME.properties,
        **graph.PLAYER.properties,
        **graph.TEAM.properties,
    }
    return parse_properties(vertices, properties).withColumnRenamed(
        "winning team", "winning_team"
    )


def graph_plays_in_edges_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Load one edge for each player and game pair in the box scores."""
    edges = graph.load_plays_in(
        Warehouse.scratch(spark), _read_game_details(spark, source_path)
    )
    return parse_properties(edges.read(), graph.PLAYS_IN.properties)


def graph_plays_on_edges_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Load one edge for each player and team pair in the box scores."""
    games = Sources(spark, source_path).read("games")
    edges = graph.load_plays_on(
        Warehouse.scratch(spark), _read_game_details(spark, source_path), games
    )
    return parse_properties(edges.read(), graph.PLAYS_ON.properties)


def graph_player_pair_edges_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Load the teammate and opponent edges with their game and point totals."""
    edges = graph.load_pairs(
        Warehouse.scratch(spark), _read_game_details(spark, source_path)
    )
    return parse_properties(edges.read(), graph.PLAYER_PAIR.properties)


def graph_pair_edges_season_upsert(spark: SparkSession, source_path: str) -> DataFrame:
    """Upsert the final season into teammate and opponent edges built from all other games."""
    warehouse = Warehouse.scratch(spark)
    season = PERIODS.last_season
    details = _read_game_details(spark, source_path)
    games = Sources(spark, source_path).read("games")
    baseline_details = details.join(
        games.where(col("season") == season), "game_id", "left_anti"
    )
    graph.load_pairs(warehouse, baseline_details)
    return graph.add_season_pairs(warehouse, details, games, season).select(
        *graph.PAIR_KEY, "num_games", "new_games", "subject_points", "object_points"
    )


def graph_player_max_points(spark: SparkSession, source_path: str) -> DataFrame:
    """Return the maximum single-game points per player name, using vertices and outgoing edges."""
    details = _read_game_details(spark, source_path)
    vertices = graph.build_player_vertices(details)
    edges = graph.plays_in_edges(details)
    return best_points_by_name(vertices, edges)


def graph_integrity_audit(spark: SparkSession, source_path: str) -> DataFrame:
    """Find dangling edge targets and vertices with no incoming edges."""
    details, games, teams = map(
        Sources(spark, source_path).read, ("game_details", "games", "teams")
    )
    edges = graph.plays_in_edges(details).union(
        graph.build_plays_on_edges(details, games)
    )
    return find_integrity_violations(
        graph.vertices(games, details, teams), edges, ["game", "team"]
    )


def player_network_summary(spark: SparkSession, source_path: str) -> DataFrame:
    """Summarize each player's teammates and opponents, including the most frequent of each."""
    return player_contacts.summary(_read_game_details(spark, source_path))


def teammate_triangles(spark: SparkSession, source_path: str) -> DataFrame:
    """Measure each player's local clustering from triangles in the teammate graph."""
    return player_network.teammate_triangles(_read_game_details(spark, source_path))


def teammate_components(spark: SparkSession, source_path: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return player_network.teammate_components(_read_game_details(spark, source_path))


def player_network_rank(spark: SparkSession, source_path: str) -> DataFrame:
    """Compute each player's centrality in the teammate and opponent graph."""
    return player_network.rank(_read_game_details(spark, source_path))


def _read_game_details(spark: SparkSession, source_path: str) -> DataFrame:
    return Sources(spark, source_path).read("game_details")
