"""Per-user engagement reports built from the date lists and monthly arrays."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
)

from stratafold.functions.arrays import array_sum
from stratafold.functions.masks import (
    MASK_DAYS,
    active_within,
    activity_mask,
    to_bit_string,
    shift_mask_to_previous_day,
)


def user_masks(snapshot: DataFrame) -> DataFrame:
    """Return a 31-day activity bitmask per row of a `users_cumulated` snapshot, sorted ascending.

    The first bit of `datelist_int` is the snapshot date. `datelist_int_literal` weights each day
    as 2^(32 - age), so the snapshot date overflows the 32 bits; it is included for comparison
    with masks stored in that format.
    """
    masks = snapshot.withColumn("mask", activity_mask("dates_active", "date"))
    return _format_bit_strings(masks, col("mask"), col("mask"))


def device_masks(snapshot: DataFrame) -> DataFrame:
    """Like `user_masks`, but combine each user's browsers in a `user_devices_cumulated` snapshot.

    The literal mask uses a sum instead of a bitwise OR, so two browsers active on the same day
    carry into the next day's bit.
    """
    masks = snapshot.withColumn(
        "mask", activity_mask("device_activity_datelist", "date")
    )
    combined_masks = masks.groupBy("user_id", "date").agg(
        bit_or("mask").alias("merged"), F.sum("mask").alias("added")
    )
    return _format_bit_strings(combined_masks, col("merged"), col("added"))


def browser_masks(snapshot: DataFrame) -> DataFrame:
    """Return a 31-day bitmask per user and browser in a `user_devices_cumulated` snapshot."""
    bit_string = to_bit_string(activity_mask("device_activity_datelist", "date"))
    return snapshot.select(
        "user_id", "browser_type", bit_string.alias("datelist_int"), "date"
    )


def engagement_flags(snapshot: DataFrame) -> DataFrame:
    """Derive each user's daily, weekly and monthly activity flags from the activity bitmask."""
    mask = col("mask")
    return snapshot.withColumn("mask", activity_mask("dates_active", "date")).select(
        "user_id",
        bit_count(mask).alias("days_active"),
        active_within(mask, 1).alias("is_daily_active"),
        active_within(mask, 7).alias("is_weekly_active"),
        active_within(mask, 7, skip=7).alias("was_active_week_before"),
        active_within(mask, MASK_DAYS).alias("is_monthly_active"),
    )


def activity_streaks(active_days: DataFrame, as_of_date: date | None) -> DataFrame:
    """Compute each user's longest and current streak from distinct (`user_id`, `day`) rows."""
    streak_key_expr = (
        "day - row_number() OVER (PARTITION BY user_id ORDER BY day) AS origin"
    )
    streaks = (
        active_days.selectExpr("*", streak_key_expr)
        .groupBy("user_id", "origin")
        .agg(
            expr("min(day) AS start"),
            expr("max(day) AS end"),
            expr("int(count(*)) days"),
        )
    )
    current_streak = when(col("end") == as_of_date, col("days")).otherwise(0)
    return streaks.groupBy("user_id").agg(
        expr("int(sum(days)) AS active_days"),
        expr("int(count(*)) AS streak_count"),
        expr("max(days) AS longest_streak"),
        expr("min(struct(-days, start)).start AS longest_start"),
        F.max(current_streak).alias("current_streak"),
    )


def monthly_trend(metric_arrays: DataFrame) -> DataFrame:
    """Compare each user's monthly `site_hits` with the previous calendar month."""
    peak_position = "array_position(metric_array, array_max(metric_array))"
    monthly_stats = metric_arrays.where("metric_name = 'site_hits'").select(
        "user_id",
        "month_start",
        array_sum("metric_array").alias("hits"),
        expr("size(array_remove(metric_array, 0)) AS active_days"),
        expr(f"month_start + int({peak_position} - 1) AS peak_date"),
    )
    month_index = expr("year(month_start) * 12 + month(month_start)")
    prev_month_window = (
        Window.partitionBy("user_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_stats.withColumn(
        "previous_hits", coalesce(F.sum("hits").over(prev_month_window), lit(0))
    ).withColumn("growth", try_divide("hits", "previous_hits"))


def _format_bit_strings(df: DataFrame, mask: Column, literal_mask: Column) -> DataFrame:
    # Also sort by user_id to avoid partition skew, since many inactive users share the same mask.
    return df.select(
        "user_id",
        to_bit_string(mask).alias("datelist_int"),
        to_bit_string(shift_mask_to_previous_day(literal_mask)).alias(
            "datelist_int_literal"
        ),
        "date",
    ).orderBy("datelist_int", "user_id")
