"""Test that table writes are validated and atomic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stratafold import RejectedBatch, TableSpec
from stratafold.files import Folder
from stratafold.operators.upsert import build_upsert_rows
from stratafold.tables.batches import append_valid_batches
from tests.support import make_df, get_physical_plan, rows_of

SPEC = TableSpec(
    name="things",
    columns={"id": "bigint", "year": "int", "kind": "string"},
    key=("id", "year"),
    partition_by="year",
    labels={"kind": ("big", "small")},
)
STORED_ROWS = [(1, 2020, "big"), (1, 2021, "big"), (2, 2021, None)]


def things(spark, rows):
    return make_df(spark, "id int, year int, kind string", rows)


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(things(spark, STORED_ROWS), {"note": "first"})
    return table


def test_new_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.table(SPEC)
    assert not table.exists
    assert table.read().dtypes == list(SPEC.columns.items())
    assert table.read().isEmpty()


def test_rows_and_metadata_persist_after_reopening(warehouse, table):
    reopened = warehouse.table(SPEC)
    assert reopened.read().dtypes == list(SPEC.columns.items())
    assert rows_of(reopened.read()) == STORED_ROWS
    assert (reopened.marks, reopened.partitions) == (
        {"note": "first"},
        {"2020", "2021"},
    )
    plan = get_physical_plan(reopened.read().where("year = 2020"))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_rejected_batch_leaves_no_changes_or_orphan_files(spark, warehouse, table):
    invalid_cases = [
        ("null key", (None, 2022, "big")),
        ("null key", (5, None, "big")),
        ("repeated key", (9, 2022, "small")),
        ("repeated key", (1, 2020, "small")),
        ("unknown label", (5, 2022, "huge")),
    ]
    for expected_error, row in invalid_cases:
        with pytest.raises(RejectedBatch, match=expected_error):
            table.append(things(spark, [(9, 2022, "big"), row]), {"note": "second"})
    reopened = warehouse.table(SPEC)
    assert (rows_of(reopened.read()), reopened.marks) == (
        STORED_ROWS,
        {"note": "first"},
    )
    assert reopened.unused_folders() == []


def test_full_keys_are_compared_only_on_hash_collision(spark, table, monkeypatch):
    calls = []

    def spy_on_violations(spec, df, original_violations=TableSpec.violations):
        calls.append(spec.name)
        return original_violations(spec, df)

    monkeypatch.setattr(TableSpec, "violations", spy_on_violations)
    table.replace(things(spark, STORED_ROWS))
    assert calls == []
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0))
    table.replace(things(spark, STORED_ROWS[1:]))
    assert (calls, rows_of(table.read())) == (["things"], STORED_ROWS[1:])


def test_replace_partitions_can_clear_partition_and_rejects_rows_outside_targets(
    spark, table
):
    with pytest.raises(RejectedBatch, match="outside the load"):
        table.replace_partitions(things(spark, [(7, 2020, "big")]), [2021])
    table.replace_partitions(things(spark, [(7, 2022, "big")]), [2021, 2022])
    assert rows_of(table.read()) == [(1, 2020, "big"), (7, 2022, "big")]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([2020]).inputFiles()
    table.upsert(things(spark, [(2, 2021, "small"), (3, 2021, "big")]))
    assert rows_of(table.read()) == [
        *STORED_ROWS[:2],
        (2, 2021, "small"),
        (3, 2021, "big"),
    ]
    assert table.read([2020]).inputFiles() == unaffected_files


def test_table_can_be_overwritten_from_itself(table):
    table.replace(table.read().withColumn("kind", lit("small")))
    assert rows_of(table.read()) == [
        (key, year, "small") for key, year, _ in STORED_ROWS
    ]


def test_interrupt_before_commit_leaves_table_unchanged(
    spark, warehouse, table, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "create_text", raise_interrupt)
        table.replace(things(spark, [(8, 2020, "big")]))
    reopened = warehouse.table(SPEC)
    assert rows_of(reopened.read()) == STORED_ROWS
    assert len(reopened.unused_folders()) == 1


def test_writer_with_stale_snapshot_cannot_commit(spark, warehouse, table):
    warehouse.table(SPEC).append(things(spark, [(3, 2020, "big")]))
    with pytest.raises(FileExistsError):
        table.append(things(spark, [(3, 2020, "small")]))
    assert rows_of(warehouse.table(SPEC).read()) == [*STORED_ROWS, (3, 2020, "big")]


def test_compaction_preserves_rows_metadata_and_old_files(spark, table):
    table.append(things(spark, [(3, 2020, "big")]))
    rows_before = rows_of(table.read())
    table.compact()
    assert (rows_of(table.read()), table.marks) == (rows_before, {"note": "first"})
    assert len(table.read([2020]).inputFiles()) == 1
    unused_dirs = [
        Path(folder.removeprefix("file:")) for folder in table.unused_folders()
    ]
    assert [(folder.name, folder.is_dir()) for folder in unused_dirs] == [
        ("year=2020", True)
    ] * 2


def test_incoming_batches_are_validated_independently(spark, table):
    incoming_keys = [
        (1, 2020),
        (5, 2020),
        (5, 2021),
        (6, 2022),
        (6, 2022),
        (None, 2023),
        (7, 2023),
    ]
    report_df = append_valid_batches(
        table, things(spark, [(*key, "big") for key in incoming_keys])
    )
    assert rows_of(report_df) == [
        (2020, 2, 0, 0, 1, False),
        (2021, 1, 0, 0, 0, True),
        (2022, 2, 0, 1, 0, False),
        (2023, 2, 1, 0, 0, False),
    ]
    assert rows_of(table.read()) == [*STORED_ROWS, (5, 2021, "big")]


def test_upsert_updates_only_specified_columns_for_existing_keys(spark):
    schema = "id string, note string, values array<int>"
    stored_df = make_df(spark, schema, [("a", "old", [1]), ("b", None, [2])])
    updates_df = make_df(spark, schema, [("b", "new", [2, 3]), ("c", "new", [4])])
    upsert_df = build_upsert_rows(stored_df, updates_df, ["id"], ["values"])
    assert rows_of(upsert_df) == [("b", None, [2, 3]), ("c", "new", [4])]
