"""Streaming job that maintains the box-score fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stratafold.models.game_facts import GAME_FACTS, GRAIN, build_fact_rows
from stratafold.operators.dedupe import deduplicate_by_max
from stratafold.streaming.runner import Sink, start
from stratafold.tables import Table, Warehouse
from stratafold.tables.spec import latest_batch_by
from stratafold.tables.table import CommitMetadata

LIVE_GAME_FACTS = replace(
    GAME_FACTS,
    name="live_game_facts",
    current=latest_batch_by(*GAME_FACTS.key, "dim_season"),
)


def game_facts(
    details: DataFrame, games: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the maximum record per key into `LIVE_GAME_FACTS` as records and corrections arrive.

    The state store holds the current maximum per key, so each batch emits and writes complete
    rows for only the affected keys.
    """

    def upsert(table: Table, batch_df: DataFrame, marks: CommitMetadata) -> None:
        table.revise(build_fact_rows(batch_df, games, list(GAME_FACTS.columns)), marks)

    deduplicated_df = deduplicate_by_max(details, GRAIN)
    return start(deduplicated_df, warehouse, [Sink(LIVE_GAME_FACTS, upsert)], every)
