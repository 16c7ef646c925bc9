"""Web event log transformations shared by all web models and reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, to_date, trunc

from stratafold.operators.joins import lookup_join
from stratafold.scratch import stage_with_totals

# Default browser for hits whose device is null, unknown or has no browser type.
UNKNOWN_BROWSER = "NA"

# Predicate for late-arriving hits, which were received on a later day than their event date.
IS_LATE = "coalesce(to_date(received_at) > to_date(event_time), false)"


def days_between(first: date, last: date) -> list[date]:
    """Return the dates from `first` to `last`, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def hits(events: DataFrame, *required_cols: str) -> DataFrame:
    """Keep events with non-null `event_time` and `required_cols`, and add their date as `day`."""
    not_null = " AND ".join(
        f"`{name}` IS NOT NULL" for name in ("event_time", *required_cols)
    )
    return events.where(not_null).selectExpr("*", "CAST(event_time AS DATE) AS day")


def aggregate_daily_visits(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user, device, host and day, with the hit count in `copies`.

    The stored web models need no finer grain and accept this in place of the raw log.
    """
    grouped = hits(events).groupBy("user_id", "device_id", "host", "day")
    midnight = col("day").cast("timestamp_ntz")
    counts_df = grouped.agg(expr(hit_count_sql(events)).alias("copies"))
    return counts_df.withColumn("event_time", midnight).drop("day")


def hit_count_sql(events: DataFrame) -> str:
    """Return the SQL aggregate that counts hits in raw events or pre-aggregated daily visits."""
    return "sum(copies)" if "copies" in events.columns else "count(*)"


def find_heavy_users(events: DataFrame, percent: int) -> DataFrame:
    """Return the users who each account for more than `percent` percent of all events."""
    counts_df, totals, _ = stage_with_totals(
        events.groupBy("user_id").count(), rows="sum(count)"
    )
    is_heavy = 100 * col("count") > percent * (totals["rows"] or 0)
    return counts_df.where(is_heavy).select("user_id").dropna()


def filter_on_day(events: DataFrame, day: date) -> DataFrame:
    """Keep events on `day`. Spark pushes this down to the scan as a timestamp range."""
    return events.where(f"to_date(event_time) = DATE '{day}'")


def filter_from_day(events: DataFrame, day: date) -> DataFrame:
    """Keep events on or after `day`."""
    return events.where(f"to_date(event_time) >= DATE '{day}'")


def filter_through_day(events: DataFrame, day: date | None) -> DataFrame:
    """Keep events on or before `day`. None, the latest day of an empty log, matches no rows."""
    return events.where(to_date("event_time") <= day)


def latest_day(events: DataFrame, *required_cols: str) -> date | None:
    """Return the latest day of any hit with non-null `required_cols`, or None if there is none."""
    return hits(events, *required_cols).agg(F.max("day")).first()[0]


def months(events: DataFrame, *required_cols: str) -> list[date]:
    """Return the start date of each month that has a hit with non-null `required_cols`."""
    return (
        hits(events, *required_cols).agg(collect_set(trunc("day", "month"))).first()[0]
    )


def with_browser(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add `is_known_device` and each device's maximum `browser_type` from `devices`."""
    browser_lookup = (
        devices.where("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            F.max("browser_type").alias("browser_type"),
            lit(True).alias("is_known_device"),
        )
    )
    return lookup_join(df, browser_lookup, ["device_id"])


def with_browser_name(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add a non-null `browser_type` that can be used as a key column."""
    return with_browser(df, devices).fillna({"browser_type": UNKNOWN_BROWSER})


def browser_hits(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Deduplicate hits by user, device and time, adding the browser. Unknown devices become null."""
    signed_in_df = events.where("user_id IS NOT NULL").select(
        "user_id", "device_id", "event_time"
    )
    device_id_sql = "if(is_known_device, device_id, NULL) AS device_id"
    return (
        with_browser(signed_in_df, devices)
        .selectExpr("user_id", device_id_sql, "browser_type", "event_time")
        .distinct()
        .withColumn("user_id", col("user_id").cast("string"))
    )
