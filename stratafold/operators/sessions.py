"""Sessionization using spans (`session_start`, `session_end`, `hits`) that merge in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, to_date


def to_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Pre-aggregate events into one span per entity and time bucket of `gap_minutes`.

    Events in the same bucket always belong to the same session. Combining them before the shuffle
    reduces even a continuously active bot to a few dozen rows per day.
    """
    time_bucket = expr(
        f"(hour(`{time_col}`) * 60 + minute(`{time_col}`)) DIV {gap_minutes}"
    )
    spans = events.groupBy(*keys, to_date(time_col), time_bucket).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        count("*").alias("hits"),
    )
    return spans.select(*keys, "session_start", "session_end", "hits")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Merge each entity's spans that overlap or are at most `gap_minutes` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("hits").alias("hits"),
        )
        .drop("_session")
    )


def get_outermost_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each entity's sessions, keeping the latest version of each.

    Sessions only grow, so an earlier version is contained in a later one and has fewer hits.
    """
    order_by = "session_start", desc("session_end"), desc("hits")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = spans.withColumn(
        "_reach", F.max("session_end").over(preceding_window)
    )
    return with_previous_end.where("_reach IS NULL OR session_end > _reach").drop(
        "_reach"
    )
