"""Streaming jobs on the web event log."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, get, sort_array
from pyspark.sql.streaming import StreamingQuery

from stratafold.functions.masks import activity_mask
from stratafold.models import traffic
from stratafold.models.deliveries import HIT_FIELDS
from stratafold.models.metrics import DENSE_HOST_ARRAYS
from stratafold.operators.sessions import merge_spans, get_outermost_spans, to_spans
from stratafold.scratch import stage_with_totals
from stratafold.streaming.runner import Sink, make_upsert_sink, start
from stratafold.tables import Table, TableSpec, Warehouse
from stratafold.tables.spec import latest_batch_by
from stratafold.tables.table import CommitMetadata

SESSION_GAP_MINUTES = 30

# True if a streaming aggregation group first appeared in this batch. In a stream, `now()` is the
# batch timestamp, even on replay. Unlike `dropDuplicates`, an aggregation combines duplicates
# before the shuffle, so a heavily duplicated hit does not cause skew.
_IS_NEW = "min(now()) = max(now()) AS is_new"

CLEAN_HITS = TableSpec(
    name="clean_hits",
    columns={**HIT_FIELDS, "browser_type": "string", "month": "date"},
    partition_by="month",
)

LIVE_DATELISTS = TableSpec(
    name="live_user_datelists",
    columns={
        "user_id": "string",
        "dates_active": "array<date>",
        "last_active": "date",
        "recent_mask": "bigint",
    },
    key=("user_id",),
    current=latest_batch_by("user_id"),
)

LIVE_HOST_ARRAYS = replace(
    DENSE_HOST_ARRAYS.spec,
    name="live_host_arrays",
    current=latest_batch_by("host", "month"),
)

SESSIONS = TableSpec(
    name="user_sessions",
    columns={
        "user_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "hits": "bigint",
        "end_month": "date",
    },
    key=("user_id", "session_start"),
    partition_by="end_month",
    current=lambda revisions: get_outermost_spans(revisions, ["user_id"]),
)


def clean_hits(
    events: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate hits, enrich them with the browser type and append them to `CLEAN_HITS`."""

    def append(table: Table, batch_df: DataFrame, marks: CommitMetadata) -> None:
        enriched_df = traffic.with_browser_name(batch_df, devices)
        table.append(
            enriched_df.withColumn(
                "month", expr("trunc(to_date(event_time), 'month')")
            ),
            marks,
        )

    new_hits = (
        traffic.hits(events).groupBy(*HIT_FIELDS).agg(expr(_IS_NEW)).where("is_new")
    )
    return start(new_hits, warehouse, [Sink(CLEAN_HITS, append)], every)


def user_datelists(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each user's active dates into `LIVE_DATELISTS`, with a bitmask as of the latest."""
    datelists = (
        traffic.hits(events, "user_id")
        .groupBy("user_id")
        .agg(sort_array(collect_set("day"), asc=False).alias("dates_active"))
        .withColumn("last_active", get("dates_active", 0))
        .withColumn("recent_mask", activity_mask("dates_active", "last_active"))
    )
    return start(datelists, warehouse, [make_upsert_sink(LIVE_DATELISTS)], every)


def host_arrays(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each host's daily hit and exact distinct visitor counts in `LIVE_HOST_ARRAYS`.

    A visitor is counted the first time their (host, day, user) key is seen. Including the user in
    the state key distributes a hot host across all tasks and avoids storing a user set per host.
    """
    arrays = DENSE_HOST_ARRAYS.arrays
    visit_keys = ["host", "day", "user_id"]

    def upsert(table: Table, batch_df: DataFrame, marks: CommitMetadata) -> None:
        daily_metrics = batch_df.groupBy("host", "day").agg(
            expr("max(hits) FILTER (WHERE user_id IS NULL) AS hit_array"),
            expr("count(user_id) FILTER (WHERE is_new) AS unique_visitors"),
        )
        updates, totals, _ = stage_with_totals(
            arrays.build(daily_metrics), months="collect_set(month)"
        )
        existing = table.read(totals["months"]).join(
            updates, ["host", "month"], "left_semi"
        )
        table.revise(arrays.add(existing, updates, running_totals=["hit_array"]), marks)

    hit_counts = (
        traffic.hits(events, "host", "user_id")
        .groupingSets([["host", "day"], visit_keys], *visit_keys)
        .agg(count("*").alias("hits"), expr(_IS_NEW))
    )
    return start(hit_counts, warehouse, [Sink(LIVE_HOST_ARRAYS, upsert)], every)


def user_sessions(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize hits into `SESSIONS`, including open sessions. A late hit can merge two."""
    hits = traffic.hits(events, "user_id").select("user_id", "event_time")
    return start(hits, warehouse, [Sink(SESSIONS, _merge_sessions)], every)


def _merge_sessions(table: Table, hits: DataFrame, marks: CommitMetadata) -> None:
    """Merge a batch into its users' existing sessions, and write the new or updated ones.

    Sessions are partitioned by end month, so partitions too old to affect the batch are pruned.
    """
    spans = to_spans(hits, ["user_id"], "event_time", SESSION_GAP_MINUTES)
    previous_day = f"greatest(to_date(session_start) - 1, DATE '{date.min}')"
    new_spans, totals, _ = stage_with_totals(
        spans, reach=f"trunc(min({previous_day}), 'month')"
    )
    if totals["reach"] is None:
        return
    months = [
        month for month in table.partitions if month >= totals["reach"].isoformat()
    ]
    user_revisions = (
        table.revisions(months)
        .join(new_spans, "user_id", "left_semi")
        .select(new_spans.columns)
    )
    existing = get_outermost_spans(user_revisions, ["user_id"])
    sessions = merge_spans(new_spans.union(existing), ["user_id"], SESSION_GAP_MINUTES)
    changed = sessions.join(existing, existing.columns, "left_anti")
    end_month = expr("trunc(to_date(session_end), 'month')")
    table.revise(changed.withColumn("end_month", end_month), marks)
