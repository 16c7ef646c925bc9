"""The property graph of players, teams and games."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, sort_array, when

from stratafold.functions.properties import from_properties, to_properties
from stratafold.operators.dedupe import deduplicate_by_max
from stratafold.operators.graph.elements import (
    EdgeSchema,
    VertexSchema,
    parse_properties,
)
from stratafold.operators.joins import lookup_join
from stratafold.operators.pairs import generate_member_pairs
from stratafold.operators.unions import union_all
from stratafold.scratch import scratch_scope, stage
from stratafold.session import get_shuffle_partitions
from stratafold.tables import Table, TableSpec, Warehouse
from stratafold.tables.ledger import IngestionLedger

# Vertex and edge types, with the schemas of their JSON properties.
GAME = VertexSchema(
    "game", {"pts_home": "int", "pts_away": "int", "winning team": "bigint"}
)
PLAYER = VertexSchema(
    "player",
    {
        "player_name": "string",
        "number_of_games": "bigint",
        "total_points": "bigint",
        "teams": "array<bigint>",
    },
)
TEAM = VertexSchema(
    "team",
    {
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "arena": "string",
        "yearfounded": "int",
    },
)

PLAYS_IN = EdgeSchema(
    PLAYER,
    GAME,
    {
        "start_position": "string",
        "pts": "int",
        "team_id": "bigint",
        "team_abbreviation": "string",
    },
)
PLAYS_ON = EdgeSchema(
    PLAYER, TEAM, {"num_games": "bigint", "first_date": "date", "last_date": "date"}
)
PLAYER_PAIR = EdgeSchema(
    PLAYER,
    PLAYER,
    {"num_games": "bigint", "subject_points": "bigint", "object_points": "bigint"},
)

# Allowed values for the type columns.
VERTEX_TYPES = (PLAYER.label, TEAM.label, GAME.label)
PAIR_EDGE_TYPES = ("plays_against", "shares_team")
EDGE_TYPES = (*PAIR_EDGE_TYPES, "plays_in", "plays_on")

VERTICES = TableSpec(
    name="vertices",
    columns={"identifier": "string", "type": "string", "properties": "string"},
    key=("identifier", "type"),
    partition_by="type",
    labels={"type": VERTEX_TYPES},
)

_EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)
EDGES = TableSpec(
    name="edges",
    columns=dict.fromkeys((*_EDGE_KEY, "properties"), "string"),
    key=_EDGE_KEY,
    partition_by="edge_type",
    labels={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
    bucket_by=("subject_identifier", "object_identifier"),
)

PAIR_KEY = ["subject_id", "object_id", "edge_type"]

# Tracks the games already aggregated into the player vertex or pair edge totals.
AGGREGATED_GAMES = IngestionLedger("totalled_games", "game_id", "bigint")
_AGGREGATED_TYPES = {PLAYER.label, *PAIR_EDGE_TYPES}


def build_game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game. The winner is the visitor unless `home_team_wins` is 1."""
    winner = expr("if(home_team_wins = 1, home_team_id, visitor_team_id)")
    return GAME.pack(games.withColumn("winning team", winner), "game_id")


def build_player_vertices(details: DataFrame) -> DataFrame:
    """Build one vertex per player, aggregated over the raw box-score rows, including duplicates."""
    per_team = details.groupBy("player_id", "team_id").agg(
        F.max("player_name").alias("name"),
        count("*").alias("lines"),
        F.sum("pts").alias("pts"),
    )
    players = per_team.groupBy("player_id").agg(
        F.max("name").alias("player_name"),
        F.sum("lines").alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        sort_array(collect_list("team_id")).alias("teams"),
    )
    return PLAYER.pack(players, "player_id")


def build_team_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per team, deduplicating by keeping the maximum row."""
    team_properties = teams.select("team_id", *TEAM.properties)
    return TEAM.pack(deduplicate_by_max(team_properties, ["team_id"]), "team_id")


def vertices(games: DataFrame, details: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the union of the game, player and team vertices."""
    return (
        build_game_vertices(games)
        .union(build_player_vertices(details))
        .union(build_team_vertices(teams))
    )


def deduplicate_appearances(details: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the maximum box-score row for each game and player."""
    return deduplicate_by_max(details, ["game_id", "player_id"], columns)


def plays_in_edges(details: DataFrame) -> DataFrame:
    """Build one edge from each player to each game whose box score lists them."""
    return _build_plays_in_edges(
        deduplicate_appearances(details, list(PLAYS_IN.properties))
    )


def build_plays_on_edges(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build one edge per player and team, with the game count and first and last game dates."""
    tenures = (
        details.select("game_id", "team_id", "player_id")
        .distinct()
        .join(games, "game_id", "left")
        .groupBy("player_id", "team_id")
        .agg(
            count("*").alias("num_games"),
            F.min("game_date_est").alias("first_date"),
            F.max("game_date_est").alias("last_date"),
        )
    )
    return PLAYS_ON.pack(
        tenures.withColumn("edge_type", lit("plays_on")), "player_id", "team_id"
    )


def get_named_appearances(
    details: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated appearances eligible for pairing: those with a player name."""
    appearances = deduplicate_appearances(
        details, ["team_abbreviation", "player_name", *measures]
    )
    return appearances.where("player_name IS NOT NULL")


def pair_appearances(
    named_appearances: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of players in a game once, with `same_team` and both players' `measures`.

    The subject is the player with the larger id. Rows with the same name are not paired, as they
    may be one person with two ids.
    """
    pairs = generate_member_pairs(named_appearances, ["game_id"], "player_id")
    return pairs.where("a.player_name != b.player_name").selectExpr(
        "a.player_id AS subject_id",
        "b.player_id AS object_id",
        "(a.team_abbreviation = b.team_abbreviation) IS TRUE AS same_team",
        *(f"a.{name} AS subject_{name}" for name in measures),
        *(f"b.{name} AS object_{name}" for name in measures),
    )


def player_pairs(details: DataFrame) -> DataFrame:
    """Aggregate games and points per player pair, separately as teammates and as opponents."""
    return _aggregate_pair_totals(stage(get_named_appearances(details, ["pts"])))


def build_pair_edges(details: DataFrame) -> DataFrame:
    """Build the teammate and opponent edges."""
    return PLAYER_PAIR.pack(player_pairs(details), "subject_id", "object_id")


def load_vertices(
    warehouse: Warehouse, games: DataFrame, details: DataFrame, teams: DataFrame
) -> Table:
    """Overwrite the vertex table."""
    table = warehouse.table(VERTICES)
    table.replace(
        vertices(games, details, teams), AGGREGATED_GAMES.restart(table, details)
    )
    return table


def load_edges(warehouse: Warehouse, details: DataFrame) -> Table:
    """Overwrite the edge table with the player-to-game, teammate and opponent edges."""
    table = warehouse.table(EDGES)
    metadata = AGGREGATED_GAMES.restart(table, details)
    with scratch_scope():
        lines = _stage_appearances(details)
        pairs = PLAYER_PAIR.pack(
            _aggregate_pair_totals(lines), "subject_id", "object_id"
        )
        table.replace(_build_plays_in_edges(lines).union(pairs), metadata)
    return table


def load_plays_in(warehouse: Warehouse, details: DataFrame) -> Table:
    """Overwrite the player-to-game edges, leaving other edge types unchanged."""
    table = warehouse.table(EDGES)
    table.replace_partitions(plays_in_edges(details), ["plays_in"])
    return table


def load_plays_on(warehouse: Warehouse, details: DataFrame, games: DataFrame) -> Table:
    """Overwrite the player-to-team edges, leaving other edge types unchanged."""
    table = warehouse.table(EDGES)
    table.replace_partitions(build_plays_on_edges(details, games), ["plays_on"])
    return table


def load_pairs(warehouse: Warehouse, details: DataFrame) -> Table:
    """Overwrite the teammate and opponent edges, leaving other edge types unchanged."""
    table = warehouse.table(EDGES)
    metadata = AGGREGATED_GAMES.restart(table, details)
    table.replace_partitions(build_pair_edges(details), PAIR_EDGE_TYPES, metadata)
    return table


def add_vertices(
    warehouse: Warehouse,
    games: DataFrame,
    details: DataFrame,
    teams: DataFrame | None = None,
) -> Table:
    """Merge a batch of complete games into the vertex table, skipping games already loaded."""
    table = warehouse.table(VERTICES)
    table.append(
        build_game_vertices(games).join(
            table.read([GAME.label]), "identifier", "left_anti"
        )
    )
    if teams is not None:
        existing_vertices = table.read([TEAM.label])
        existing_teams = parse_properties(
            existing_vertices, TEAM.properties
        ).withColumn("team_id", expr("bigint(identifier)"))
        merged_vertices = build_team_vertices(
            teams.unionByName(existing_teams, allowMissingColumns=True)
        )
        table.upsert(merged_vertices.subtract(existing_vertices))
    if (lines := _filter_unprocessed_games(table, details)) is not None:
        incoming = stage(build_player_vertices(lines))
        combined = incoming.unionByName(
            table.read([PLAYER.label]).join(incoming, "identifier", "left_semi")
        )
        totals = (
            parse_properties(combined, PLAYER.properties)
            .groupBy("identifier")
            .agg(
                F.max("player_name").alias("player_name"),
                *(
                    F.sum(name).alias(name)
                    for name in ("number_of_games", "total_points")
                ),
                expr(
                    "sort_array(array_distinct(flatten(collect_list(teams)))) AS teams"
                ),
            )
        )
        table.upsert(
            PLAYER.pack(totals, "identifier"), marks=AGGREGATED_GAMES.add(table, lines)
        )
    return table


def add_edges(warehouse: Warehouse, details: DataFrame) -> Table:
    """Apply `add_plays_in` and then `add_pairs`, deduplicating appearances once for both."""
    with scratch_scope():
        lines = _stage_appearances(details)
        _add_plays_in(warehouse, lines, _build_plays_in_edges)
        return _add_pairs(
            warehouse, lines, lambda new_lines: _aggregate_pair_totals(stage(new_lines))
        )


def add_plays_in(warehouse: Warehouse, details: DataFrame) -> Table:
    """Append player-to-game edges for new games. Each game's rows must arrive in one batch."""
    return _add_plays_in(warehouse, details, plays_in_edges)


def add_pairs(warehouse: Warehouse, details: DataFrame) -> Table:
    """Merge a batch of complete games into the pair totals, skipping games already aggregated.

    The game ids are committed together with the totals, so reruns are idempotent. In a bucketed
    warehouse the totals are stored bucketed, so the next batch shuffles only its own pairs.
    """
    with scratch_scope():
        return _add_pairs(warehouse, details, player_pairs)


def add_season_pairs(
    warehouse: Warehouse, details: DataFrame, games: DataFrame, season: int
) -> DataFrame:
    """Merge the unprocessed games of a completed or in-progress season into the pair totals.

    Returns the stored totals for every pair in the season, with their season game count as
    `new_games`.
    """
    lines = details.join(games.where(col("season") == season), "game_id", "left_semi")
    table = add_pairs(warehouse, lines)
    season_pairs = player_pairs(lines).selectExpr(*PAIR_KEY, "num_games AS new_games")
    return _lookup_stored_totals(table, season_pairs)


def _stage_appearances(details: DataFrame) -> DataFrame:
    """Deduplicate and stage appearances with the columns that player-to-game and pair edges need."""
    return stage(
        deduplicate_appearances(details, [*PLAYS_IN.properties, "player_name"])
    )


def _build_plays_in_edges(lines: DataFrame) -> DataFrame:
    return PLAYS_IN.pack(
        lines.withColumn("edge_type", lit("plays_in")), "player_id", "game_id"
    )


def _aggregate_pair_totals(lines: DataFrame) -> DataFrame:
    """Compute the `player_pairs` totals from already staged appearances."""
    named_appearances = lines.where("player_name IS NOT NULL").select(
        "game_id", "player_id", "team_abbreviation", "player_name", "pts"
    )
    return (
        pair_appearances(named_appearances, ["pts"])
        .groupBy("subject_id", "object_id", "same_team")
        .agg(
            count("*").alias("num_games"),
            F.sum("subject_pts").alias("subject_points"),
            F.sum("object_pts").alias("object_points"),
        )
        .withColumn("edge_type", expr("if(same_team, 'shares_team', 'plays_against')"))
        .drop("same_team")
    )


def _add_plays_in(
    warehouse: Warehouse,
    lines: DataFrame,
    build_edges: Callable[[DataFrame], DataFrame],
) -> Table:
    table = warehouse.table(EDGES)
    existing_games = (
        table.read(["plays_in"])
        .selectExpr("bigint(object_identifier) AS game_id")
        .distinct()
    )
    table.append(
        build_edges(lookup_join(lines, existing_games, ["game_id"], "left_anti"))
    )
    return table


def _add_pairs(
    warehouse: Warehouse,
    lines: DataFrame,
    build_pairs: Callable[[DataFrame], DataFrame],
) -> Table:
    table = warehouse.table(EDGES)
    if (lines := _filter_unprocessed_games(table, lines)) is None:
        return table

    def repartition_if_bucketed(pairs: DataFrame) -> DataFrame:
        num_buckets = get_shuffle_partitions(warehouse.spark)
        return (
            pairs.repartition(num_buckets, *EDGES.bucket_by)
            if warehouse.bucketed
            else pairs
        )

    new_totals = build_pairs(lines).selectExpr(
        "string(subject_id) AS subject_identifier",
        "string(object_id) AS object_identifier",
        "edge_type",
        *PLAYER_PAIR.properties,
    )
    if table.partitions.isdisjoint(PAIR_EDGE_TYPES):
        edges = PLAYER_PAIR.pack(repartition_if_bucketed(new_totals), *EDGES.bucket_by)
    else:
        new_totals = stage(new_totals)
        edges = union_all(
            _merge_pair_totals(
                table,
                edge_type,
                repartition_if_bucketed(
                    new_totals.where(col("edge_type") == edge_type)
                ),
            )
            for edge_type in PAIR_EDGE_TYPES
        )
    metadata = AGGREGATED_GAMES.add(table, lines)
    table.replace_partitions(
        edges, PAIR_EDGE_TYPES, metadata, bucketed=warehouse.bucketed
    )
    return table


def _merge_pair_totals(
    edges: Table, edge_type: str, new_totals: DataFrame
) -> DataFrame:
    """Return all `edge_type` edges with `new_totals` added. Only updated edges' JSON is parsed."""
    join_keys = list(EDGES.bucket_by)
    has_update = col("num_games").isNotNull()
    existing_edges = edges.read([edge_type]).select(*join_keys, "properties")
    joined = existing_edges.join(new_totals.drop("edge_type"), join_keys, "full")
    sums = {
        name: expr(f"coalesce({name} + _old.{name}, {name}, _old.{name})")
        for name in PLAYER_PAIR.properties
    }
    parsed = joined.withColumn(
        "_old", when(has_update, from_properties(PLAYER_PAIR.properties))
    )
    return parsed.withColumns(sums).select(
        *join_keys,
        lit(PLAYER_PAIR.subject.label).alias("subject_type"),
        lit(PLAYER_PAIR.object.label).alias("object_type"),
        lit(edge_type).alias("edge_type"),
        when(has_update, to_properties(PLAYER_PAIR.properties))
        .otherwise(col("properties"))
        .alias("properties"),
    )


def _filter_unprocessed_games(table: Table, details: DataFrame) -> DataFrame | None:
    """Return the rows of games not yet aggregated into `table`, or None if there are none."""
    if (
        AGGREGATED_GAMES.name not in table.marks
        and table.partitions & _AGGREGATED_TYPES
    ):
        raise ValueError(
            f"{table.spec.name} does not record which games it totals; reset it"
        )
    lines = AGGREGATED_GAMES.unseen(table, details)
    return None if lines.isEmpty() else lines


def _lookup_stored_totals(edges: Table, pairs: DataFrame) -> DataFrame:
    """Inner join `pairs` to their stored totals, parsing JSON only for the matching edges."""
    existing_edges = edges.read(PAIR_EDGE_TYPES).selectExpr(
        "CAST(subject_identifier AS BIGINT) AS subject_id",
        "CAST(object_identifier AS BIGINT) AS object_id",
        "edge_type",
        "properties",
    )
    return parse_properties(
        existing_edges.join(pairs, PAIR_KEY), PLAYER_PAIR.properties
    )
