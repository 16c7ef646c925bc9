"""Queries on the monthly metric arrays of users and hosts."""

from calendar import monthrange
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stratafold.models import metrics, traffic, visitors
from stratafold.models.metrics import DENSE_HOST_ARRAYS, HOST_ARRAYS, USER_ARRAYS
from stratafold.reports import engagement
from stratafold.sources import Sources
from stratafold.tables import Warehouse


def user_metric_arrays_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Upsert the latest day of events into each user's array of daily hits."""
    return _load_latest_day(USER_ARRAYS, _read_events(spark, source_path))


def host_reduced_daily_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Upsert the latest day of events into each host's sparse arrays, which omit inactive days."""
    return _load_latest_day(HOST_ARRAYS, _read_events(spark, source_path))


def host_dense_daily_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Upsert the latest day of events into dense host arrays indexed by day of month."""
    return _load_latest_day(DENSE_HOST_ARRAYS, _read_events(spark, source_path))


def host_dense_arrays_backfill(spark: SparkSession, source_path: str) -> DataFrame:
    """Backfill the dense host arrays, including exact monthly distinct visitor counts."""
    events = _read_events(spark, source_path)
    end_date = DENSE_HOST_ARRAYS.latest_day(events)
    return metrics.backfill_host_months(
        Warehouse.scratch(spark), events, end_date
    ).read()


def user_multi_metric_arrays(spark: SparkSession, source_path: str) -> DataFrame:
    """Add the `hosts_visited` and `devices_used` metrics alongside each user's hit arrays."""
    warehouse = Warehouse.scratch(spark)
    events = _read_events(spark, source_path)
    USER_ARRAYS.seed(warehouse, events, USER_ARRAYS.latest_day(events))
    return USER_ARRAYS.add_metrics(
        warehouse, events, ["hosts_visited", "devices_used"]
    ).read()


def late_hits_metric_upsert(spark: SparkSession, source_path: str) -> DataFrame:
    """Upsert late hits into full-month arrays of on-time hits and report each row's `outcome`."""
    warehouse = Warehouse.scratch(spark)
    events = _read_events(spark, source_path)
    latest_day = USER_ARRAYS.latest_day(events)
    month_end = latest_day and latest_day.replace(
        day=monthrange(latest_day.year, latest_day.month)[1]
    )
    before_df = USER_ARRAYS.seed(
        warehouse, events.where(f"NOT {traffic.IS_LATE}"), month_end
    ).read()
    late_events = events.where(traffic.IS_LATE)
    join_keys = ["user_id", "month_start"]
    after_df = USER_ARRAYS.add_late_hits(warehouse, late_events, "backlog").read()
    upsert_outcomes = (
        traffic.hits(late_events, "user_id")
        .selectExpr("user_id", "trunc(day, 'month') AS month_start")
        .distinct()
        .join(
            before_df.selectExpr(*join_keys, "'updated' AS outcome"), join_keys, "left"
        )
        .fillna({"outcome": "inserted"})
    )
    return after_df.join(upsert_outcomes, join_keys, "left").fillna(
        {"outcome": "untouched"}
    )


def late_hits_host_restatement(spark: SparkSession, source_path: str) -> DataFrame:
    """Seed host arrays from on-time hits, then restate the host months affected by late hits."""
    warehouse = Warehouse.scratch(spark)
    events = _read_events(spark, source_path)
    on_time_events = events.where(f"NOT {traffic.IS_LATE}")
    late_events = events.where(traffic.IS_LATE)
    HOST_ARRAYS.seed(warehouse, on_time_events, HOST_ARRAYS.latest_day(events))
    return HOST_ARRAYS.restate(warehouse, events, late_events).read()


def metric_arrays_daily_totals(spark: SparkSession, source_path: str) -> DataFrame:
    """Sum the users' monthly arrays element-wise and explode the totals into daily rows."""
    events = _read_events(spark, source_path)
    arrays = USER_ARRAYS.rows(events, USER_ARRAYS.latest_day(events))
    totals = USER_ARRAYS.arrays.daily_totals(arrays, "metric_array", by=["metric_name"])
    return totals.toDF("metric_name", "month_date", "hits")


def user_monthly_trend(spark: SparkSession, source_path: str) -> DataFrame:
    """Compute each user's month-over-month trend from the monthly arrays."""
    return engagement.monthly_trend(USER_ARRAYS.rows(_read_events(spark, source_path)))


def host_visitors_approx(spark: SparkSession, source_path: str) -> DataFrame:
    """Estimate distinct visitors across days and hosts from stored daily sketches."""
    sketches = visitors.load_sketches(
        Warehouse.scratch(spark), _read_events(spark, source_path)
    )
    return visitors.rollup_visitors(sketches.read())


def _load_latest_day(model: metrics.ArrayModel, events: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(events.sparkSession)
    latest_day = model.latest_day(events)
    if latest_day is not None:
        model.seed(warehouse, events, latest_day - timedelta(days=1))
        model.load_day(warehouse, events, latest_day)
    return warehouse.table(model.spec).read()


def _read_events(spark: SparkSession, source_path: str) -> DataFrame:
    return Sources(spark, source_path).read("web_events")
