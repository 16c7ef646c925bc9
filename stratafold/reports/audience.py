"""Daily and weekly audience metrics.

Every report first reduces the event log to one row per user and day or week, so high-volume bots
cause no data skew from the first shuffle onward.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, try_divide

from stratafold.models import traffic
from stratafold.operators.cohorts import cohort_retention
from stratafold.scratch import stage_with_totals

# Lookback window, in days, for each rolling active user count.
ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 31}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_REFERENCE_MONDAY = date(1970, 1, 5)
_USER_DAY_WINDOW = "OVER (PARTITION BY user_id ORDER BY day)"


def get_user_active_days(events: DataFrame) -> DataFrame:
    """Return the distinct days on which each user was active."""
    return traffic.hits(events, "user_id").select("user_id", "day").distinct()


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for every date in the event log.

    On each date, a user is counted once, using their most recent active day. An active day
    therefore covers the dates until the user's next one, capped at the longest window (`reach`).
    Rows are aggregated by day and `reach` before being exploded into dates, which avoids a
    31-row fan-out per user and day.
    """
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    reach_expr = f"least(datediff(lead(day) {_USER_DAY_WINDOW}, day), {max_window_days}) AS reach"
    counts = (
        get_user_active_days(events)
        .selectExpr("day", reach_expr)
        .groupBy("day", "reach")
        .count()
    )
    counts, bounds, _ = stage_with_totals(counts, last="max(day)")
    exploded = counts.selectExpr(
        "count", "posexplode(sequence(day, day + reach - 1)) AS (age, date)"
    )
    date_spine = counts.agg(expr("explode(sequence(min(day), max(day))) AS date"))
    agg_exprs = (
        expr(f"sum(if(age < {days}, count, 0)) AS {name}")
        for name, days in ACTIVE_USER_WINDOWS.items()
    )
    return (
        exploded.where(col("date") <= bounds["last"])
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("date")
        .agg(*agg_exprs)
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for every date in the event log.

    Only active days are classified. Churned and stale users are derived from those counts, which
    avoids generating a row per inactive user and day.
    """
    daily_counts = (
        get_user_active_days(events)
        .selectExpr("day", f"datediff(day, lag(day) {_USER_DAY_WINDOW}) AS pause")
        .groupBy("day")
        .agg(
            expr("count(*) AS active"),
            expr("count_if(pause IS NULL) AS new"),
            expr("count_if(pause = 1) AS retained"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per active day.
    over_clause = "OVER (ORDER BY day)"
    gap_filled_counts = (
        daily_counts.selectExpr(
            "*",
            f"sum(new) {over_clause} AS seen",
            f"if(lag(day) {over_clause} + 1 = day, lag(active) {over_clause}, 0) AS eve",
            f"coalesce(lead(day) {over_clause} - 1, day) AS until",
        )
        .selectExpr("*", "posexplode(sequence(day, until)) AS (idle, date)")
        .selectExpr(
            "date",
            "seen",
            *(
                f"if(idle = 0, {name}, 0) AS {name}"
                for name in ("active", "new", "retained")
            ),
            "CASE idle WHEN 0 THEN eve WHEN 1 THEN active ELSE 0 END AS active_before",
        )
    )
    return gap_filled_counts.selectExpr(
        "date",
        "new AS new_users",
        "retained AS retained_users",
        "active - new - retained AS resurrected_users",
        "active_before - retained AS churned_users",
        "seen - active - (active_before - retained) AS stale_users",
    )


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of new users. Weeks run Monday to Sunday."""
    latest_day = traffic.latest_day(events, "user_id") or _REFERENCE_MONDAY
    last_week = (latest_day - _REFERENCE_MONDAY).days // 7
    week_expr = f"int(floor(datediff(day, DATE '{_REFERENCE_MONDAY}') / 7)) AS week"
    user_weeks = (
        traffic.hits(events, "user_id").selectExpr("user_id", week_expr).distinct()
    )
    return cohort_retention(user_weeks, "user_id", "week", last_week).selectExpr(
        f"DATE '{_REFERENCE_MONDAY}' + 7 * cohort AS cohort_week",
        "periods_since AS weeks_since",
        "cohort_size",
        "active AS active_users",
        "retention",
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Count each day's late-arriving hits and the users an end-of-day load would have missed."""
    delay_expr = f"if({traffic.IS_LATE}, datediff(to_date(received_at), day), 0)"
    daily_user_stats = (
        traffic.hits(events, "user_id")
        .groupBy(col("day").alias("event_date"), "user_id")
        .agg(
            expr("count(*) AS all_hits"),
            expr(f"count_if({traffic.IS_LATE}) AS late"),
            expr(f"max({delay_expr}) AS delay"),
        )
    )
    return daily_user_stats.groupBy("event_date").agg(
        expr("sum(all_hits) AS hits"),
        expr("sum(late) AS late_hits"),
        expr("count(*) AS active_users"),
        expr("count_if(late = all_hits) AS missed_users"),
        expr("max(delay) AS max_delay_days"),
    )


def hits_per_user_quantiles(
    events: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate daily quantiles of hits per active user with mergeable, bounded-size sketches."""
    estimates = percentile_approx(
        "count", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        traffic.hits(events, "user_id")
        .groupBy(col("day").alias("event_date"), "user_id")
        .count()
        .groupBy("event_date")
        .agg(
            count("*").alias("users"),
            estimates.alias("estimates"),
            F.max("count").alias("most"),
        )
        .selectExpr(
            "event_date",
            "users AS active_users",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
            "most AS max_hits",
        )
    )
