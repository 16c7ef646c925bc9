"""Test that streaming jobs match their batch results after a failure and micro-batch replay."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stratafold import Sources, Table
from stratafold.models import activity, actors, game_facts, metrics, traffic
from stratafold.streaming import actors as actor_streams
from stratafold.streaming import games, web
from stratafold.streaming.runner import ROCKSDB_STATE_CONFIG, read_source_stream
from tests.odd_tables import generate_edge_case_tables
from tests.support import make_arrow_table, rows_of

END_OF_LOG = date(2023, 2, 28)


@pytest.fixture
def sources(spark, odd_folder):
    return Sources(spark, odd_folder)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a runner that fails a job right after its first write and restarts it to replay that batch."""

    def publish_and_fail(table, *args, original_publish=Table._publish):
        original_publish(table, *args)
        raise RuntimeError("stopped")

    def run_with_replay(source, job, batches=None):
        rows = generate_edge_case_tables()[source]
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = read_source_stream(spark, source, str(input_dir), files_per_batch=1)
        for batch_index, batch in enumerate(batches or [rows[::2], rows[1::2]]):
            pq.write_table(
                make_arrow_table(source, batch), input_dir / f"{batch_index}.parquet"
            )
            if batch_index == 0:
                with monkeypatch.context() as patch:
                    patch.setattr(Table, "_publish", publish_and_fail)
                    with pytest.raises(StreamingQueryException, match="stopped"):
                        job(stream_df).awaitTermination()
        job(stream_df).awaitTermination()
        assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONFIG)

    return run_with_replay


@pytest.mark.parametrize(
    "job", ["datelists", "host arrays", "sessions", "facts", "actors"]
)
def test_single_row_batch_writes_only_affected_key(
    spark, warehouse, sources, tmp_path, job
):
    hit = {"user_id": 5, "host": "a.example", "event_time": datetime(2022, 9, 30, 0, 1)}
    game_detail = {
        **generate_edge_case_tables()["game_details"][0],
        "game_id": 5,
        "team_abbreviation": "zzz",
    }
    credit = {"actor": "only early", "film_year": 1961}
    games_df = sources.read("games")
    source, row, spec, start_query = {
        "datelists": ("web_events", hit, web.LIVE_DATELISTS, web.user_datelists),
        "host arrays": ("web_events", hit, web.LIVE_HOST_ARRAYS, web.host_arrays),
        "sessions": ("web_events", hit, web.SESSIONS, web.user_sessions),
        "facts": (
            "game_details",
            game_detail,
            games.LIVE_GAME_FACTS,
            lambda stream_df, target: games.game_facts(stream_df, games_df, target),
        ),
        "actors": (
            "actor_films",
            credit,
            actor_streams.LIVE_ACTOR_HISTORY,
            lambda stream_df, target: actor_streams.actor_history(
                stream_df, target, 2019, 2021
            ),
        ),
    }[job]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_index, batch in enumerate([generate_edge_case_tables()[source], [row]]):
        existing_files = set(Path(warehouse.path, spec.name).rglob("*.parquet"))
        pq.write_table(
            make_arrow_table(source, batch), input_dir / f"{batch_index}.parquet"
        )
        start_query(
            read_source_stream(spark, source, str(input_dir)), warehouse
        ).awaitTermination()
    new_files = set(Path(warehouse.path, spec.name).rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1

    table = warehouse.table(spec)
    rows_before = rows_of(table.read())
    table.compact()
    revisions_df = spec.conform(table.revisions(table.partitions))
    assert rows_of(table.read()) == rows_of(revisions_df) == rows_before


def test_clean_hits(run, warehouse, sources):
    devices_df = sources.read("devices")
    run(
        "web_events", lambda events_df: web.clean_hits(events_df, devices_df, warehouse)
    )
    stored_df = warehouse.table(web.CLEAN_HITS).read().drop("month")
    deduplicated_df = (
        traffic.hits(sources.read("web_events")).drop("received_at").distinct()
    )
    expected_df = traffic.with_browser(deduplicated_df, devices_df).fillna(
        {"browser_type": "NA"}
    )
    assert rows_of(stored_df) == rows_of(expected_df.select(stored_df.columns))


def test_user_datelists(run, warehouse, sources):
    run("web_events", lambda events_df: web.user_datelists(events_df, warehouse))
    datelists = rows_of(
        activity.USERS.snapshots(sources.read("web_events"), END_OF_LOG, END_OF_LOG)
    )

    def build_bitmask(days):
        return sum(
            2 ** (31 - days_ago)
            for day in days
            if (days_ago := (days[0] - day).days) <= 30
        )

    expected = [
        (user_id, days, days[0], build_bitmask(days)) for user_id, days, _ in datelists
    ]
    assert rows_of(warehouse.table(web.LIVE_DATELISTS).read()) == expected


def test_host_arrays(run, warehouse, sources):
    run("web_events", lambda events_df: web.host_arrays(events_df, warehouse))
    expected_df = metrics.DENSE_HOST_ARRAYS.rows(sources.read("web_events"), END_OF_LOG)
    stored_df = warehouse.table(web.LIVE_HOST_ARRAYS).read()
    assert rows_of(stored_df) == rows_of(web.LIVE_HOST_ARRAYS.conform(expected_df))


def test_game_facts(run, warehouse, sources):
    games_df = sources.read("games")
    run(
        "game_details",
        lambda details_df: games.game_facts(details_df, games_df, warehouse),
    )
    expected_df = game_facts.load(
        warehouse, sources.read("game_details"), games_df
    ).read()
    assert rows_of(warehouse.table(games.LIVE_GAME_FACTS).read()) == rows_of(
        expected_df
    )


def test_actor_history(run, warehouse, sources):
    run(
        "actor_films",
        lambda credits_df: actor_streams.actor_history(
            credits_df, warehouse, 1970, 2021
        ),
    )
    snapshots_df = actors.snapshots(sources.read("actor_films"), 1970, 2021)
    stored_df = warehouse.table(actor_streams.LIVE_ACTOR_HISTORY).read()
    assert rows_of(stored_df) == rows_of(actors.ACTORS_SCD.runs(snapshots_df, 2021))


def test_late_hit_merges_sessions_across_month_boundary(run, warehouse):
    def make_timestamp(minutes, microseconds=0):
        return datetime(2023, 2, 1) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    times = [
        [
            make_timestamp(-40),
            make_timestamp(20),
            make_timestamp(20),
            make_timestamp(50, 1),
            make_timestamp(-90_000),
        ],
        [None],
        [make_timestamp(-10)],
    ]
    times[-1].append(datetime.min)
    batches = [
        [{"user_id": 1, "event_time": time} for time in batch_times]
        for batch_times in times
    ]
    run(
        "web_events", lambda events_df: web.user_sessions(events_df, warehouse), batches
    )
    assert rows_of(warehouse.table(web.SESSIONS).read().drop("end_month")) == [
        (1, datetime.min, datetime.min, 1),
        (1, make_timestamp(-90_000), make_timestamp(-90_000), 1),
        (1, make_timestamp(-40), make_timestamp(20), 4),
        (1, make_timestamp(50, 1), make_timestamp(50, 1), 1),
    ]
