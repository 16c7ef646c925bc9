"""Ingest CSV batches into typed tables and quarantine malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from stratafold.scratch import scratch_scope, stage_with_totals
from stratafold.sources.csv import parse_lines, read_csv
from stratafold.sources.schemas import SCHEMAS
from stratafold.tables import Table, TableSpec, Warehouse
from stratafold.tables.ledger import IngestionLedger

# CSV schemas, in field order. Team lines have a leading league id.
TEAM_FIELDS = {"league_id": "bigint", **SCHEMAS["teams"]}
HIT_FIELDS = {
    name: dtype
    for name, dtype in SCHEMAS["web_events"].items()
    if name != "received_at"
}

_FILE_LINE = {"line_id": "bigint", "file_name": "string"}

DELIVERED_TEAMS = TableSpec(
    "delivered_teams", {"line_id": "bigint", **TEAM_FIELDS}, ["line_id"]
)
REJECTED_TEAM_LINES = TableSpec("rejected_team_lines", SCHEMAS["team_lines"])
DELIVERED_HITS = TableSpec(
    name="delivered_hits",
    columns={**_FILE_LINE, **HIT_FIELDS, "event_date": "date"},
    partition_by="event_date",
    rebalance=True,
)
REJECTED_HIT_LINES = TableSpec("rejected_hit_lines", SCHEMAS["event_lines"])

LOADED_FILES = IngestionLedger("loaded_files", "file_name", "string")


def load_team_lines(warehouse: Warehouse, lines: DataFrame) -> tuple[Table, Table]:
    """Overwrite the delivered teams and their quarantine table from one headerless CSV batch."""
    parsed = parse_lines(lines, TEAM_FIELDS, required=["team_id"])
    teams = warehouse.table(DELIVERED_TEAMS)
    quarantine = warehouse.table(REJECTED_TEAM_LINES)
    teams.replace(parsed.where("accepted"))
    quarantine.replace(parsed.where("NOT accepted"))
    return teams, quarantine


def load_hit_lines(warehouse: Warehouse, lines: DataFrame) -> tuple[Table, Table]:
    """Append hits from complete CSV files, partitioned by day, and quarantine malformed lines.

    Each table commits a file's lines in a single write and tracks its ingested files in a ledger.
    Reruns are therefore idempotent, even after a failure between the two writes. Already ingested
    files are skipped, new files are parsed once, and existing hits are never read.
    """
    hits = warehouse.table(DELIVERED_HITS)
    quarantine = warehouse.table(REJECTED_HIT_LINES)
    # The quarantine table is written last, so any file in its ledger is fully ingested.
    pending_lines = LOADED_FILES.unseen(quarantine, lines)
    data_lines = pending_lines.where(~col("raw_line").eqNullSafe(",".join(HIT_FIELDS)))
    parsed = parse_lines(data_lines, HIT_FIELDS, required=["event_time"]).withColumns(
        {
            "event_date": to_date("event_time"),
            "raw_line": expr("if(accepted, NULL, raw_line)"),
        }
    )
    with scratch_scope():
        parsed, totals, _ = stage_with_totals(parsed, lines="count(*)")
        if totals["lines"]:
            for table, predicate in ((hits, "accepted"), (quarantine, "NOT accepted")):
                new_rows = LOADED_FILES.unseen(table, parsed)
                table.append(
                    new_rows.where(predicate), LOADED_FILES.add(table, new_rows)
                )
    return hits, quarantine


def load_csv_folder(
    warehouse: Warehouse, source: str, path: str, line_ending: str = "\n"
) -> Table:
    """Overwrite the typed copy of raw table `source` from CSV files with headers.

    Any malformed record fails the load and leaves the table unchanged.
    """
    table = warehouse.table(TableSpec(source, SCHEMAS[source]))
    table.replace(
        read_csv(warehouse.spark, path, SCHEMAS[source], line_ending=line_ending)
    )
    return table
