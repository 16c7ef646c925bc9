"""The box-score fact table: one row per game, team and player."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stratafold.functions.clock import minutes_sql
from stratafold.operators.dedupe import deduplicate_by_max
from stratafold.sources.schemas import BOX_SCORE_MEASURES
from stratafold.tables import Table, TableSpec, Warehouse

GRAIN = ("game_id", "team_id", "player_id")

# Absence reason codes found in box-score comments.
ABSENCE_CODES = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}

GAME_FACTS = TableSpec(
    name="fct_game_details",
    columns={
        "dim_game_id": "bigint",
        "dim_game_date": "date",
        "dim_season": "int",
        "dim_team_id": "bigint",
        "dim_player_id": "bigint",
        "dim_player_name": "string",
        "dim_start_position": "string",
        "dim_is_playing_at_home": "boolean",
        **{f"dim_{absence}": "boolean" for absence in ABSENCE_CODES},
        "m_minutes": "double",
        "m_minutes_literal": "double",
        **{f"m_{measure}": "int" for measure in BOX_SCORE_MEASURES},
    },
    key=("dim_game_id", "dim_team_id", "dim_player_id"),
    partition_by="dim_season",
    sort_by=("dim_game_id",),
)

# Facts with a stricter uniqueness constraint: at most one row per player, team and day.
DAILY_APPEARANCES = TableSpec(
    name="daily_appearances",
    columns={
        "game_date": "date",
        "team_id": "bigint",
        "player_id": "bigint",
        "game_id": "bigint",
        "batch_month": "date",
    },
    key=("game_date", "team_id", "player_id"),
    partition_by="batch_month",
    rebalance=True,
)


class _BoxScoreColumn(NamedTuple):
    source: str
    sql: str


# Fact columns derived from a box-score row. `m_minutes_literal` adds the seconds to the
# minutes without unit conversion, for comparison with tables that were loaded that way.
_BOX_SCORE_COLUMNS = {
    **{
        f"dim_{name}": _BoxScoreColumn(name, name)
        for name in ("player_name", "start_position")
    },
    **{
        f"dim_{name}": _BoxScoreColumn(
            "comment_text", f"contains(comment_text, '{code}') IS TRUE"
        )
        for name, code in ABSENCE_CODES.items()
    },
    "m_minutes": _BoxScoreColumn("min_played", minutes_sql("min_played")),
    "m_minutes_literal": _BoxScoreColumn(
        "min_played", minutes_sql("min_played", seconds_per_minute=1)
    ),
    **{f"m_{name}": _BoxScoreColumn(name, name) for name in BOX_SCORE_MEASURES},
}

# Fact columns derived after the join with games. `dim_won` is for reports and is not stored.
_GAME_COLUMNS = {
    **{f"dim_{name}": name for name in GRAIN},
    "dim_game_date": "game_date_est",
    "dim_season": "season",
    "dim_is_playing_at_home": "team_id = home_team_id",
    "dim_won": "team_id <=> decode(home_team_wins, 1, home_team_id, 0, visitor_team_id)",
}


class FactView(NamedTuple):
    """An on-demand view of the facts over the raw tables. Reports accept it like a stored table.

    Spark cannot push column pruning through the deduplication, so the required columns are
    selected first. This narrows the scan and both shuffles.
    """

    details: DataFrame
    games: DataFrame

    def select(self, *columns: str) -> DataFrame:
        """Return the fact `columns` for all known games, keeping the maximum row per key."""
        source_columns = {
            _BOX_SCORE_COLUMNS[name].source
            for name in columns
            if name in _BOX_SCORE_COLUMNS
        }
        box_scores = deduplicate_by_max(self.details, GRAIN, sorted(source_columns))
        return build_fact_rows(box_scores, self.games, columns)


Facts = DataFrame | FactView


def select_unprefixed(
    facts: Facts, dimensions: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Select the given dimensions and measures, stripping their `dim_` and `m_` prefixes."""
    columns = [
        *(f"dim_{name}" for name in dimensions),
        *(f"m_{name}" for name in measures),
    ]
    return facts.select(*columns).toDF(*dimensions, *measures)


def build_fact_rows(
    box_scores: DataFrame, games: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join deduplicated box-score rows to games and derive the fact `columns`.

    Comments are reduced to flags before the join, so their text is not shuffled again. Both sides
    of the join come directly from a shuffle, so adaptive query execution can split a skewed game.
    """
    box_score_exprs = (
        f"{_BOX_SCORE_COLUMNS[name].sql} AS {name}"
        for name in columns
        if name in _BOX_SCORE_COLUMNS
    )
    joined = box_scores.selectExpr(*GRAIN, *box_score_exprs).join(games, "game_id")
    return joined.selectExpr(
        *(f"{_GAME_COLUMNS.get(name, name)} AS {name}" for name in columns)
    )


def daily_appearances(details: DataFrame, games: DataFrame) -> DataFrame:
    """Return candidate rows for `DAILY_APPEARANCES`, batched by game month."""
    appearances = details.select(*GRAIN).distinct().join(games, "game_id")
    return appearances.selectExpr(
        *GRAIN,
        "game_date_est AS game_date",
        "trunc(game_date_est, 'month') AS batch_month",
    )


def load(warehouse: Warehouse, details: DataFrame, games: DataFrame) -> Table:
    """Overwrite the fact table."""
    table = warehouse.table(GAME_FACTS)
    table.replace(FactView(details, games).select(*GAME_FACTS.columns))
    return table


def append(warehouse: Warehouse, details: DataFrame, games: DataFrame) -> Table:
    """Append facts for games not yet in the table. Each game's rows must arrive in one batch."""
    table = warehouse.table(GAME_FACTS)
    seasons = [season for [season] in games.select("season").distinct().collect()]
    existing_games = table.read(seasons).selectExpr("dim_game_id AS game_id").distinct()
    new_games = games.join(existing_games, "game_id", "left_anti")
    table.append(FactView(details, new_games).select(*GAME_FACTS.columns))
    return table
