"""Graph embeddings in which vertices with similar neighbourhoods have similar vectors."""

from collections.abc import Sequence

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, get, inline, lit

from stratafold.models.graph import VERTEX_TYPES
from stratafold.operators.joins import Links, lookup_join
from stratafold.operators.unions import union_all
from stratafold.scratch import StagedResult, stage, stage_with_totals
from stratafold.session import get_shuffle_partitions

DIMENSIONS = 32
STEPS = 4

# Bounds on the target number of edges per block when a large team's edges are split.
MIN_BLOCK_LINKS = 5_000
MAX_BLOCK_LINKS = 500_000


def embed_vertices(
    details: DataFrame, games: DataFrame, teams: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return each player, team and game with its `degree`, unit `embedding` and 2D projection.

    Players link to their games and teams, and games to their two teams. The dot product of two
    embeddings is their cosine similarity; `map_x` and `map_y` are the top two principal components.
    """
    routing_table = stage(_build_routing_table(_build_adjacency(details, games, teams)))
    embeddings = _compute_fastrp_embeddings(routing_table, dimensions)
    axes = [[0.0] * dimensions] * 2
    if embeddings.totals["vertices"] > 1:
        features = embeddings.rows.select(
            array_to_vector("embedding").alias("features")
        )
        axes = PCA(k=2, inputCol="features").fit(features).pc.toArray().T.tolist()
    return embeddings.rows.select(
        F.col("id").cast("string").alias("identifier"),
        get(lit(list(VERTEX_TYPES)), "kind").alias("type"),
        "degree",
        "embedding",
        *(
            _dot_product(axis).alias(name)
            for axis, name in zip(axes, ("map_x", "map_y"))
        ),
    )


def _build_adjacency(
    details: DataFrame, games: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build a symmetric edge list with self-loops, encoding vertex types as integers.

    An edge's `team_id` is the minimum over its source rows.
    """
    player, game, team = (
        f"{VERTEX_TYPES.index(k)}, {k}_id" for k in ("player", "game", "team")
    )
    game_teams = games.selectExpr(
        "game_id", "explode(array(home_team_id, visitor_team_id)) AS team_id"
    )

    def build_edges(df: DataFrame, *vertices: str) -> DataFrame:
        pairs = [f"{src}, {dst}" for src in vertices for dst in vertices]
        stacked = f"stack({len(pairs)}, {', '.join(pairs)})"
        return df.selectExpr(f"{stacked} AS (kind, id, to_kind, to_id)", "team_id")

    edge_dfs = [build_edges(details, player, game), build_edges(details, player, team)]
    edge_dfs += [build_edges(game_teams, game, team), build_edges(teams, team)]
    key_cols = ["kind", "id", "to_kind", "to_id"]
    valid_edges = union_all(edge_dfs).dropna(subset=key_cols)
    return valid_edges.groupBy(*key_cols).agg(
        expr("coalesce(min(team_id), 0) AS team_id")
    )


def _build_routing_table(links: DataFrame) -> DataFrame:
    """Return one row per vertex and `block`, with the vertex's `targets` in that block.

    A block holds one team's edges. A game has two teams and a player has few, so a vertex has far
    fewer blocks than edges. A team too large for one task is salted across several blocks, which
    also bounds the targets per row. Blocks only affect partitioning, not the result.
    """
    links, totals, _ = stage_with_totals(links, links="count(*)")
    links_per_partition = totals["links"] // get_shuffle_partitions(links.sparkSession)
    block_size = min(max(links_per_partition, MIN_BLOCK_LINKS), MAX_BLOCK_LINKS)
    salt_counts = links.groupBy("team_id").agg(
        expr(f"ceil(count(*) / {block_size}) AS lanes")
    )
    skewed_teams = stage_with_totals(salt_counts.where("lanes > 1"), teams="count(*)")
    salt = "0"
    if skewed_teams.totals["teams"]:
        links = lookup_join(links, skewed_teams.rows, ["team_id"])
        salt = (
            "pmod(xxhash64(least(id, to_id), greatest(id, to_id)), coalesce(lanes, 1))"
        )
    grouped = links.groupBy("kind", "id", expr(f"xxhash64(team_id, {salt}) AS block"))
    return grouped.agg(expr("collect_list(struct(to_kind, to_id)) AS targets"))


def _compute_fastrp_embeddings(
    routing_table: DataFrame, dimensions: int
) -> StagedResult:
    """Compute vertex embeddings based on FastRP (Chen et al., CIKM 2019).

    Each vertex is initialized with random signs hashed from its id, then repeatedly averaged with
    its neighbours. The result is a random projection of the end-point distribution of a short
    random walk. Each iteration sends a vector once to each of its blocks and pre-aggregates there,
    so shuffles carry one vector per vertex and block instead of one per edge.
    """
    dim_cols = [f"part_{dim}" for dim in range(dimensions)]

    def random_sign_sql(dim: int) -> str:
        return f"2D * getbit(xxhash64({dim // 64}, kind, id), {dim % 64}) - 1"

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(df.sparkSession), "block")

    def average_neighbours(routed_vectors: DataFrame) -> DataFrame:
        messages = routed_vectors.select(inline("targets"), *dim_cols)
        means = (expr(f"sum({col}) / count(*) AS {col}") for col in dim_cols)
        by_vertex = messages.groupBy(expr("to_kind AS kind"), expr("to_id AS id"))
        return by_vertex.agg(expr("count(*) - 1 AS degree"), *means)

    signs = (f"{random_sign_sql(dim)} AS {col}" for dim, col in enumerate(dim_cols))
    vectors = average_neighbours(
        repartition_by_block(routing_table).selectExpr("targets", *signs)
    )
    # Walks alternate between players and games, so the two would have nothing in common unless both
    # odd- and even-length walks contribute. Adding each vertex's initial signs back ensures that.
    with_initial_signs = (
        f"{col} + {random_sign_sql(dim)} AS {col}" for dim, col in enumerate(dim_cols)
    )
    vectors = vectors.selectExpr("kind", "id", *with_initial_signs)
    with Links(routing_table, ["kind", "id"]) as neighbours:
        for _ in range(STEPS - 1):
            vectors = average_neighbours(repartition_by_block(neighbours.join(vectors)))
        l2_norm = f"greatest(sqrt({' + '.join(f'{c} * {c}' for c in dim_cols)}), 1e-12) AS length"
        unit_vector = (
            f"array({', '.join(f'float({c} / length)' for c in dim_cols)}) AS embedding"
        )
        normalized = vectors.selectExpr("*", l2_norm).selectExpr(
            "kind", "id", "degree", unit_vector
        )
        return stage_with_totals(normalized, vertices="count(*)")


def find_most_similar(
    embeddings: DataFrame, identifier: str, kind: str, count: int = 10
) -> DataFrame:
    """Return a vertex's `count` nearest neighbours of the same type, with their `similarity`."""
    same_type = embeddings.where(F.col("type") == kind)
    query_row = same_type.where(F.col("identifier") == identifier).first()
    if query_row is None:
        raise KeyError(f"no {kind} vertex {identifier}")
    candidates = same_type.where(F.col("identifier") != identifier)
    scored = candidates.select(
        "identifier", "type", _dot_product(query_row["embedding"]).alias("similarity")
    )
    return scored.orderBy(desc("similarity"), "identifier").limit(count)


def _dot_product(vector: Sequence[float]) -> Column:
    return expr(
        " + ".join(f"{x!r}D * embedding[{dim}]" for dim, x in enumerate(vector))
    )
