"""Test date lists, bitmasks and monthly arrays: initial loads, month boundaries, reruns and late hits."""

from dataclasses import replace
from datetime import date, datetime, time

import pytest

from stratafold import Sources
from stratafold.models import activity, metrics, traffic
from stratafold.queries import metrics as queries
from stratafold.reports import engagement
from stratafold.tables import ChangedPeriod, MissingPeriod
from tests.support import make_df, make_source_df, rows_of

DAYS = traffic.days_between(date(2023, 1, 30), date(2023, 2, 2))


def january(day):
    return date(2023, 1, day)


def make_hits_df(spark, *hits):
    """Build web events for a single host from (user ID, day of January) pairs."""
    rows = [
        {
            "user_id": user_id,
            "host": "h",
            "event_time": datetime.combine(january(day), time()),
        }
        for user_id, day in hits
    ]
    return make_source_df(spark, "web_events", rows)


@pytest.fixture
def recent_events(spark, odd_folder):
    return (
        Sources(spark, odd_folder)
        .read("web_events")
        .where(f"event_time >= '{DAYS[0]}'")
    )


@pytest.mark.parametrize("by_browser", [False, True])
def test_incremental_datelists_match_backfill(
    spark, warehouse, odd_folder, recent_events, by_browser
):
    devices_df = Sources(spark, odd_folder).read("devices")
    model = (
        activity.build_user_devices_model(devices_df) if by_browser else activity.USERS
    )
    for day in (*DAYS, DAYS[1]):
        table = model.load_day(warehouse, recent_events, day)
    backfill_df = model.snapshots(recent_events, DAYS[0], DAYS[-1])
    assert rows_of(table.read()) == rows_of(backfill_df)
    assert model.loaded_through(table) == DAYS[-1]


@pytest.mark.parametrize(
    "model", [metrics.USER_ARRAYS, metrics.HOST_ARRAYS], ids=["user", "host"]
)
def test_incremental_arrays_match_backfill_across_month_boundary(
    warehouse, recent_events, model
):
    for day in (*DAYS, DAYS[1], DAYS[2]):
        table = model.load_day(warehouse, recent_events, day)
    assert rows_of(table.read()) == rows_of(
        model.spec.conform(model.rows(recent_events, DAYS[-1]))
    )
    with pytest.raises(MissingPeriod):
        model.load_day(warehouse, recent_events, date(2023, 2, 4))


def test_incremental_loads_include_added_metrics(warehouse, recent_events):
    user_model = metrics.USER_ARRAYS
    user_model.seed(warehouse, recent_events, DAYS[0])
    user_model.add_metrics(warehouse, recent_events, ["hosts_visited", "devices_used"])
    table = user_model.load_day(warehouse, recent_events, DAYS[1])
    backfill_df = replace(user_model, metrics=list(metrics.USER_METRICS)).rows(
        recent_events, DAYS[1]
    )
    assert rows_of(table.read()) == rows_of(user_model.spec.conform(backfill_df))


def test_dense_arrays_zero_fill_inactive_days_and_sparse_arrays_omit_them(spark):
    events_df = make_hits_df(spark, (1, 1), (1, 1), (1, 3), *[(2, 3)] * 4)
    users_df = metrics.USER_ARRAYS.rows(events_df, january(3))
    assert rows_of(users_df.select("user_id", "metric_array")) == [
        (1, [2, 0, 1]),
        (2, [0, 0, 4]),
    ]
    hosts_df = metrics.HOST_ARRAYS.rows(events_df, january(4))
    assert rows_of(hosts_df) == [("h", january(1), [2, 5], [1, 2])]
    totals_df = metrics.USER_ARRAYS.arrays.daily_totals(users_df, "metric_array")
    assert rows_of(totals_df) == [(january(1), 2), (january(2), 0), (january(3), 5)]


def test_reloading_changed_day_overwrites_dense_arrays_and_raises_for_sparse(
    spark, warehouse
):
    partial_df = make_hits_df(spark, (1, 1), (2, 2), (1, 3))
    complete_df = make_hits_df(spark, (1, 1), (1, 2), (3, 2), (1, 3))
    user_model = metrics.USER_ARRAYS
    host_model = metrics.HOST_ARRAYS
    for model in (user_model, host_model):
        model.seed(warehouse, partial_df, january(1))
        for day in (2, 3, 2):
            model.load_day(
                warehouse, traffic.filter_on_day(partial_df, january(day)), january(day)
            )
    stored_df = user_model.load_day(warehouse, complete_df, january(2)).read()
    assert rows_of(stored_df) == rows_of(
        user_model.spec.conform(user_model.rows(complete_df, january(3)))
    )
    with pytest.raises(ChangedPeriod):
        host_model.load_day(warehouse, complete_df, january(2))


def test_late_hit_is_reported_as_update_when_count_exceeds_float_precision(
    spark, monkeypatch
):
    events_df = spark.range(2**24 + 1).selectExpr(
        "1L AS user_id",
        "TIMESTAMP_NTZ '2023-01-01' AS event_time",
        "if(id = 0, TIMESTAMP_NTZ '2023-01-02', NULL) AS received_at",
    )
    monkeypatch.setattr(Sources, "read", lambda *_: events_df)
    assert rows_of(queries.late_hits_metric_upsert(spark, "").select("outcome")) == [
        ("updated",)
    ]


def test_add_late_hits_is_idempotent_per_batch(spark, warehouse):
    metrics.USER_ARRAYS.seed(warehouse, make_hits_df(spark, (1, 1), (2, 2)), january(3))
    late_hits_df = make_hits_df(spark, (1, 1), (3, 2), (3, 9))
    for batch_id in ("monday", "monday", "tuesday"):
        table = metrics.USER_ARRAYS.add_late_hits(warehouse, late_hits_df, batch_id)
    stored_rows = rows_of(table.read().select("user_id", "metric_array"))
    assert stored_rows == [(1, [3, 0, 0]), (2, [0, 1, 0]), (3, [0, 2, 0])]


def test_datelist_repair_matches_rebuild_and_is_idempotent(
    spark, warehouse, odd_folder
):
    events_df = Sources(spark, odd_folder).read("web_events")
    date_range = (january(16), january(18))
    activity.USERS.backfill(
        warehouse, events_df.where(f"NOT {traffic.IS_LATE}"), *date_range
    )
    days = traffic.days_between(*date_range)
    assert not activity.USERS.repair(
        warehouse, events_df.where(traffic.IS_LATE), days
    ).isEmpty()
    assert activity.USERS.repair(
        warehouse, events_df.where(traffic.IS_LATE), days
    ).isEmpty()
    stored_df = warehouse.table(activity.USERS.spec).read()
    assert rows_of(stored_df) == rows_of(
        activity.USERS.snapshots(events_df, *date_range)
    )


def test_bitmask_starts_at_snapshot_date_and_literal_bitmask_drops_it(spark):
    dates = [january(31), january(30), january(1), date(2022, 12, 31)]
    schema = "user_id string, dates_active array<date>, date date"
    [row] = engagement.user_masks(
        make_df(spark, schema, [("u", dates, january(31))])
    ).collect()
    assert (int(row.datelist_int, 2), int(row.datelist_int_literal, 2)) == (
        0xC0000002,
        0x80000004,
    )


def test_two_browsers_on_same_day_cause_bit_carry_only_in_literal_bitmask(spark):
    schema = "user_id string, date date, browser_type string, device_activity_datelist array<date>"
    rows = [("u", january(31), browser, [january(29)]) for browser in "ab"]
    [row] = engagement.device_masks(make_df(spark, schema, rows)).collect()
    assert (int(row.datelist_int, 2), int(row.datelist_int_literal, 2)) == (
        0x20000000,
        0x80000000,
    )
