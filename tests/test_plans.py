"""Test that interrupted load plans resume and produce the same result as an uninterrupted run."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratafold import Sources, Warehouse, catalog
from stratafold.cli import main
from stratafold.models import activity, game_facts, metrics, players, traffic
from stratafold.plans.catch_up import LOAD_LOG, catch_up, get_web_models
from stratafold.plans.rebuild import rebuild
from stratafold.queries import plans, get_sql_definitions
from stratafold.sources import SchemaMismatch
from stratafold.streaming.actors import LIVE_ACTOR_HISTORY
from tests.support import (
    assert_matches_sql,
    rows_of,
    stopped_before_publishing,
    write_sources,
)

SQL_DEFINITIONS = get_sql_definitions()

# Maps each table in a rebuilt warehouse to the queries that define its expected rows.
QUERIES_BY_TABLE = {
    "players": ["players_backfill"],
    "players_scd": ["players_scd_backfill"],
    "actors": ["actors_backfill"],
    "actors_history_scd": ["actors_scd_backfill"],
    "vertices": ["graph_vertices_load"],
    "edges": ["graph_plays_in_edges_load", "graph_player_pair_edges_load"],
    "fct_game_details": ["game_facts_load"],
    "users_cumulated": ["users_daily_load"],
    "user_devices_cumulated": ["user_devices_daily_load"],
    "hosts_cumulated": ["hosts_daily_load"],
    "array_metrics": ["user_metric_arrays_load"],
    "host_activity_reduced": ["host_reduced_daily_load"],
}


@pytest.fixture(scope="module")
def rebuilt(spark, odd_folder, tmp_path_factory):
    """Interrupt a rebuild at the players table, rerun it, and return the warehouse and result."""
    path = str(tmp_path_factory.mktemp("rebuilt"))
    with stopped_before_publishing("players", 1):
        rebuild(spark, odd_folder, path)
    assert not Warehouse(spark, path).table(players.PLAYERS_SCD.spec).exists
    return Warehouse(spark, path), dict(rows_of(rebuild(spark, odd_folder, path)))


def test_cli_reports_only_from_stored_periods(spark, rebuilt, odd_folder, tmp_path):
    report_args = ["report", "user_activity_masks", "--warehouse", rebuilt[0].path]
    main(["--output", f"{tmp_path}/masks", *report_args])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/masks"),
        SQL_DEFINITIONS[report_args[1]],
        odd_folder,
    )
    for period_args in (["--day", "2023-01-03"], ["--season", "2030"]):
        with pytest.raises(SystemExit, match=f"no snapshot of {period_args[1]}"):
            main([*report_args, *period_args])


def test_rebuild_validates_source_schemas_before_writing(spark, tmp_path):
    folder = write_sources(tmp_path / "raw")
    pq.write_table(pa.table({"device_id": [1.5]}), f"{folder}/devices.parquet")
    with pytest.raises(
        SchemaMismatch, match="device_id is double.*browser_type is missing"
    ):
        rebuild(spark, folder, f"{tmp_path}/target")
    assert not (tmp_path / "target").exists()


def test_catch_up_resumes_after_interrupted_table_and_log_commits(
    spark, warehouse, odd_folder
):
    events, devices = map(Sources(spark, odd_folder).read, ("web_events", "devices"))
    start_date = date(2023, 1, 31)
    end_date = date(2023, 2, 2)
    for table_name, version in [(activity.HOSTS.spec.name, 2), (LOAD_LOG.name, 2)]:
        with stopped_before_publishing(table_name, version):
            catch_up(warehouse, events, devices, start_date, end_date)
    for _ in range(2):
        load_log = catch_up(warehouse, events, devices, start_date, end_date)
    assert_matches_sql(load_log, SQL_DEFINITIONS["web_models_catch_up"], odd_folder)
    assert {table.version for table in catalog.list_published_tables(warehouse)} == {
        3,
        4,
    }
    host_model = metrics.HOST_ARRAYS
    stored = warehouse.table(host_model.spec).read()
    assert rows_of(stored) == rows_of(
        host_model.spec.conform(host_model.rows(events, end_date))
    )


def test_web_tables_match_rebuild_after_late_arriving_hits(
    spark, warehouse, odd_folder
):
    events, devices = map(Sources(spark, odd_folder).read, ("web_events", "devices"))
    seed_date = date(2023, 1, 30)
    load_date = date(2023, 1, 31)
    catch_up(
        warehouse, events.where(f"NOT {traffic.IS_LATE}"), devices, load_date, load_date
    )
    for since in ("2023-01-20", "2022-01-01"):
        main(
            ["late-hits", since, "--sources", odd_folder, "--warehouse", warehouse.path]
        )
    for model in get_web_models(devices):
        if isinstance(model, metrics.ArrayModel):
            expected = model.spec.conform(model.rows(events, load_date))
        else:
            expected = model.snapshots(events, seed_date, load_date)
        assert rows_of(warehouse.table(model.spec).read()) == rows_of(expected)


def test_cli_exits_with_error_on_rejected_load(warehouse, odd_folder):
    with pytest.raises(SystemExit, match="no version as of 2021"):
        main(
            [
                "late-credits",
                "2021",
                "--sources",
                odd_folder,
                "--warehouse",
                warehouse.path,
            ]
        )
