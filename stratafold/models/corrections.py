"""Store season corrections and propagate them to the player tables."""

from pyspark.sql import DataFrame

from stratafold.models import players
from stratafold.operators.dedupe import deduplicate_by_max
from stratafold.scratch import stage
from stratafold.sources.schemas import SCHEMAS
from stratafold.tables import Table, TableSpec, Warehouse

# The latest correction for each player and season.
SEASON_CORRECTIONS = TableSpec(
    name="season_corrections",
    columns=SCHEMAS["player_season_corrections"],
    key=("player_name", "season"),
)

_KEY = list(SEASON_CORRECTIONS.key)
_PRECEDENCE_COLUMNS = ("received_on", "correction_id")


def apply_corrections(
    warehouse: Warehouse, seasons: DataFrame, batch: DataFrame
) -> Table:
    """Restate all stored snapshots and history versions for the players corrected in `batch`.

    A correction replaces the entire season row, or inserts it if missing. Duplicates are resolved
    by latest `received_on`, then highest `correction_id`; rows with a null player or season are
    ignored. The selected corrections are stored and compared with later batches, so the result is
    independent of batch order and boundaries, and an interrupted run is safe to retry.
    """
    table = warehouse.table(SEASON_CORRECTIONS)
    incoming = batch.dropna(subset=_KEY)
    candidates = incoming.unionByName(table.read().join(incoming, _KEY, "left_semi"))
    other_columns = (
        name for name in candidates.columns if name not in _PRECEDENCE_COLUMNS
    )
    table.upsert(
        deduplicate_by_max(
            candidates.select(*_PRECEDENCE_COLUMNS, *other_columns), _KEY
        )
    )

    affected_players = stage(incoming.select("player_name").distinct())
    affected_seasons = corrected_seasons(warehouse, seasons).join(
        affected_players, "player_name", "left_semi"
    )
    return players.restate(warehouse, stage(affected_seasons))


def corrected_seasons(warehouse: Warehouse, seasons: DataFrame) -> DataFrame:
    """Return the season rows with the stored corrections applied."""
    corrections = warehouse.table(SEASON_CORRECTIONS).read().select(seasons.columns)
    return corrections.unionByName(seasons.join(corrections, _KEY, "left_anti"))
