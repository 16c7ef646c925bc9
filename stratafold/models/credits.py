"""The credits table: one row per actor and film, with the latest votes and rating."""

from pyspark.sql import DataFrame

from stratafold.operators.dedupe import deduplicate_by_max
from stratafold.operators.upsert import build_upsert_rows
from stratafold.sources.schemas import SCHEMAS
from stratafold.tables import Table, TableSpec, Warehouse

CREDITS = TableSpec("actor_credits", SCHEMAS["actor_films"], key=("actor", "filmid"))
REJECTED_CREDITS = TableSpec("rejected_credits", SCHEMAS["actor_films"])

# Columns updated on a key match. Title, year and received date keep their original values.
CORRECTED_COLUMNS = ("votes", "rating")


def upsert_credits(warehouse: Warehouse, batch: DataFrame) -> Table:
    """Insert the new credits in `batch` and update the existing ones.

    Duplicates within a batch are resolved by latest `received_on`. Credits with a null film id
    have no key and are quarantined, unless they are already in the quarantine table.
    """
    quarantine = warehouse.table(REJECTED_CREDITS)
    rejected = REJECTED_CREDITS.conform(batch.where("filmid IS NULL"))
    quarantine.append(rejected.exceptAll(quarantine.read()))

    ordered_columns = (
        "received_on",
        *(name for name in CREDITS.columns if name != "received_on"),
    )
    updates = deduplicate_by_max(
        batch.where("filmid IS NOT NULL").select(*ordered_columns), CREDITS.key
    )
    table = warehouse.table(CREDITS)
    table.upsert(
        build_upsert_rows(table.read(), updates, CREDITS.key, CORRECTED_COLUMNS)
    )
    return table
