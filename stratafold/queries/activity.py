"""Queries on user, browser and host date lists, and on audience metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stratafold.models import activity, traffic
from stratafold.queries import PERIODS
from stratafold.reports import audience, engagement
from stratafold.sources import Sources
from stratafold.tables import Warehouse

DAY = PERIODS.snapshot_day
MONTH_START = DAY.replace(day=1)


def users_daily_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Incrementally load one day into each user's list of active dates."""
    return _run_daily_load(activity.USERS, _read_events(spark, source_path))


def user_devices_daily_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Incrementally load one day into the list of active dates for each user and browser."""
    return _run_daily_load(
        _build_user_devices_model(spark, source_path), _read_events(spark, source_path)
    )


def hosts_daily_load(spark: SparkSession, source_path: str) -> DataFrame:
    """Incrementally load one day into each host's list of active dates."""
    return _run_daily_load(activity.HOSTS, _read_events(spark, source_path))


def users_datelist_backfill(spark: SparkSession, source_path: str) -> DataFrame:
    """Backfill a month of daily user snapshots in one run."""
    events = _read_events(spark, source_path)
    return activity.USERS.backfill(
        Warehouse.scratch(spark), events, MONTH_START, DAY
    ).read()


def late_hits_datelist_repair(spark: SparkSession, source_path: str) -> DataFrame:
    """Apply late-arriving hits to a month of user snapshots and return the changed rows."""
    warehouse = Warehouse.scratch(spark)
    events = _read_events(spark, source_path)
    activity.USERS.backfill(
        warehouse, events.where(f"NOT {traffic.IS_LATE}"), MONTH_START, DAY
    )
    days = traffic.days_between(MONTH_START, DAY)
    return activity.USERS.repair(warehouse, events.where(traffic.IS_LATE), days)


def events_browser_dedupe(spark: SparkSession, source_path: str) -> DataFrame:
    """Deduplicate hits by user, device and timestamp, and add each hit's browser."""
    return traffic.browser_hits(
        _read_events(spark, source_path), Sources(spark, source_path).read("devices")
    )


def user_activity_masks(spark: SparkSession, source_path: str) -> DataFrame:
    """Encode each user's last 31 days of activity as a 32-bit mask."""
    return engagement.user_masks(
        activity.USERS.snapshots(_read_events(spark, source_path), DAY, DAY)
    )


def device_activity_masks(spark: SparkSession, source_path: str) -> DataFrame:
    """Combine each user's per-browser date lists into one 32-bit mask."""
    snapshot = _build_user_devices_model(spark, source_path).snapshots(
        _read_events(spark, source_path), DAY, DAY
    )
    return engagement.device_masks(snapshot)


def browser_activity_masks(spark: SparkSession, source_path: str) -> DataFrame:
    """Build a 32-bit mask per user and browser, showing which browsers were used on each day."""
    snapshot = _build_user_devices_model(spark, source_path).snapshots(
        _read_events(spark, source_path), DAY, DAY
    )
    return engagement.browser_masks(snapshot)


def user_engagement_flags(spark: SparkSession, source_path: str) -> DataFrame:
    """Derive each user's daily, weekly and monthly activity flags from the bitmask."""
    return engagement.engagement_flags(
        activity.USERS.snapshots(_read_events(spark, source_path), DAY, DAY)
    )


def user_activity_streaks(spark: SparkSession, source_path: str) -> DataFrame:
    """Return each user's longest and current streak of consecutive active days."""
    events = _read_events(spark, source_path)
    return engagement.activity_streaks(
        audience.get_user_active_days(events), traffic.latest_day(events, "user_id")
    )


def active_users_rolling(spark: SparkSession, source_path: str) -> DataFrame:
    """Count rolling daily, weekly and monthly active users for each day."""
    return audience.rolling_active_users(_read_events(spark, source_path))


def user_growth_accounting(spark: SparkSession, source_path: str) -> DataFrame:
    """Break down each day's users into new, retained, resurrected, churned and stale."""
    return audience.growth_accounting(_read_events(spark, source_path))


def user_retention_cohorts(spark: SparkSession, source_path: str) -> DataFrame:
    """Compute week-by-week retention rates for weekly cohorts of new users."""
    return audience.weekly_cohorts(_read_events(spark, source_path))


def late_arrival_audit(spark: SparkSession, source_path: str) -> DataFrame:
    """Report the late-arriving hits and users that an end-of-day load would miss."""
    return audience.late_arrivals(_read_events(spark, source_path))


def user_hits_quantiles_approx(spark: SparkSession, source_path: str) -> DataFrame:
    """Estimate the daily median and upper percentiles of hits per active user."""
    return audience.hits_per_user_quantiles(_read_events(spark, source_path))


def _run_daily_load(model: activity.DateListModel, events: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(events.sparkSession)
    model.seed(warehouse, events, DAY - timedelta(days=1))
    return model.load_day(warehouse, events, DAY).read([DAY])


def _read_events(spark: SparkSession, source_path: str) -> DataFrame:
    return Sources(spark, source_path).read("web_events")


def _build_user_devices_model(
    spark: SparkSession, source_path: str
) -> activity.DateListModel:
    return activity.build_user_devices_model(
        Sources(spark, source_path).read("devices")
    )
