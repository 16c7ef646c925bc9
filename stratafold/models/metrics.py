"""Reduced fact tables for web events: one row of daily values per user or host and month."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, trunc

from stratafold.functions.arrays import array_sum
from stratafold.models import traffic
from stratafold.operators.dedupe import have_same_rows
from stratafold.operators.monthly_arrays import MonthlyArrays
from stratafold.scratch import stage_with_totals
from stratafold.tables import ChangedPeriod, MissingPeriod, Table, TableSpec, Warehouse

# SQL aggregate for each user metric, evaluated over one day's hits.
USER_METRICS = {
    "site_hits": "count(*)",
    "hosts_visited": "count(DISTINCT host)",
    "devices_used": "count(DISTINCT device_id)",
}

# Table metadata keys (`Table.marks`): the last loaded day, the metrics added after the initial
# load, the late-arriving deliveries already applied, and a checksum of each day's values loaded
# into sparse arrays.
LOADED_THROUGH = "loaded_through"
ADDED_METRICS = "added_metrics"
LATE_DELIVERIES = "late_deliveries"
DAY_DIGESTS = "day_digests"


@dataclass(frozen=True)
class ArrayModel(ABC):
    """Base model for a table of monthly arrays, partitioned by month."""

    spec: TableSpec
    arrays: MonthlyArrays

    @abstractmethod
    def daily(self, events: DataFrame) -> DataFrame:
        """Aggregate `events` to one row per entity and day."""

    @abstractmethod
    def latest_day(self, events: DataFrame) -> date | None:
        """Return the latest day with a qualifying hit, or None if there is none."""

    def rows(self, events: DataFrame, end_date: date | None = date.max) -> DataFrame:
        """Compute the table as of `end_date` from the full log. Counts are still exact integers."""
        return self.arrays.build(
            self.daily(traffic.filter_through_day(events, end_date)), end_date
        )

    def seed(self, warehouse: Warehouse, events: DataFrame, day: date | None) -> Table:
        """Overwrite the table with its state as of `day`, as a baseline for incremental loads."""
        table = warehouse.table(self.spec)
        table.replace(self.rows(events, day), {LOADED_THROUGH: day and day.isoformat()})
        return table

    def load_day(self, warehouse: Warehouse, events: DataFrame, day: date) -> Table:
        """Upsert one day into its month, reading only that month's rows and that day's hits.

        Days must be loaded in order; skipping one raises `MissingPeriod`. Reloading a day
        overwrites its values in dense arrays. Sparse arrays do not map elements to days, so the
        reloaded values must be unchanged, or `ChangedPeriod` is raised.
        """
        table = warehouse.table(self.spec)
        month = day.replace(day=1)
        watermark = self.loaded_through(table)
        if watermark is not None and day > watermark + timedelta(days=1):
            raise MissingPeriod(f"{self.spec.name} is loaded only through {watermark}")
        is_new = watermark is None or day > watermark
        marks = {LOADED_THROUGH: day.isoformat()}
        daily_df = self._as_stored(table).daily(traffic.filter_on_day(events, day))
        if not self.arrays.dense:
            digest_sql = (
                f"coalesce(bit_xor(xxhash64({', '.join(daily_df.columns)})), 0)"
            )
            daily_df, totals, _ = stage_with_totals(daily_df, digest=digest_sql)
            marks[DAY_DIGESTS] = {
                **table.marks.get(DAY_DIGESTS, {}),
                str(day): totals["digest"],
            }

        stored_df = table.read([month])
        if is_new:
            table.replace_partitions(
                self.arrays.step(stored_df, daily_df, day), [month], marks
            )
        elif self.arrays.dense:
            table.replace_partitions(
                self.arrays.overwrite(stored_df, daily_df, day, watermark), [month]
            )
        elif marks[DAY_DIGESTS] != table.marks.get(DAY_DIGESTS):
            rebuilt_df = self.spec.conform(
                self.recomputed(table, traffic.filter_from_day(events, month))
            )
            if not have_same_rows(
                rebuilt_df.where(col(self.arrays.month) == month), stored_df
            ):
                raise ChangedPeriod(
                    f"{day} has changed in {self.spec.name}; restate the table"
                )
        return table

    def recomputed(self, table: Table, events: DataFrame) -> DataFrame:
        """Recompute the rows from `events` alone, through the last day loaded into `table`."""
        return self._as_stored(table).rows(events, self.loaded_through(table))

    def restate(
        self, warehouse: Warehouse, events: DataFrame, late_events: DataFrame
    ) -> Table:
        """Recompute from the log the stored months of entities with late-arriving hits."""
        table = warehouse.table(self.spec)
        watermark = self.loaded_through(table)
        months = traffic.months(late_events)
        if watermark is not None and months:
            model = self._as_stored(table)
            month = trunc("day", "month").alias(self.arrays.month)
            late_keys = model.daily(late_events).select(*self.arrays.keys, month)
            recent_df = traffic.filter_through_day(
                traffic.filter_from_day(events, min(months)), watermark
            )
            daily_df = (
                model.daily(recent_df)
                .select("*", month)
                .join(late_keys, late_keys.columns, "semi")
            )
            table.upsert(self.arrays.build(daily_df, watermark))
        return table

    def loaded_through(self, table: Table) -> date | None:
        """Return the last loaded day (the watermark), or None before the first load."""
        watermark = table.marks.get(LOADED_THROUGH)
        return date.fromisoformat(watermark) if watermark else None

    def element_counts(self, table: Table, day: date) -> DataFrame:
        """Return the array size, as `elements`, of each row written by the load of `day`."""
        month_df = table.read([day.replace(day=1)])
        return month_df.selectExpr(f"size({self.arrays.arrays[0]}) AS elements")

    def _as_stored(self, table: Table) -> "ArrayModel":
        """Return this model, including any metrics added to `table` since its initial load."""
        return self


@dataclass(frozen=True)
class UserArrays(ArrayModel):
    """One array per user, month and metric. `metrics` are keys of `USER_METRICS`."""

    metrics: Sequence[str] = ("site_hits",)

    def daily(self, events: DataFrame) -> DataFrame:
        metric_sql = {**USER_METRICS, "site_hits": traffic.hit_count_sql(events)}
        agg_exprs = (expr(f"{metric_sql[name]} AS {name}") for name in self.metrics)
        wide_df = (
            traffic.hits(events, "user_id").groupBy("user_id", "day").agg(*agg_exprs)
        )
        return wide_df.unpivot(
            ["user_id", "day"], list(self.metrics), "metric_name", "metric_array"
        )

    def latest_day(self, events: DataFrame) -> date | None:
        return traffic.latest_day(events, "user_id")

    def add_metrics(
        self, warehouse: Warehouse, events: DataFrame, names: Sequence[str]
    ) -> Table:
        """Backfill new metrics through the last loaded day. Later daily loads include them."""
        table = warehouse.table(self.spec)
        if not table.exists:
            raise MissingPeriod(f"{self.spec.name} has not been loaded yet")
        metrics_df = replace(self, metrics=names).rows(
            events, self.loaded_through(table)
        )
        added_metrics = sorted({*table.marks.get(ADDED_METRICS, ()), *names})
        table.upsert(metrics_df, marks={ADDED_METRICS: added_metrics})
        return table

    def add_late_hits(
        self, warehouse: Warehouse, late_events: DataFrame, delivery_id: str
    ) -> Table:
        """Add late-arriving hits to `site_hits` by event date, without reading the log.

        Counts do not show which hits they already include, so `delivery_id` is committed with
        them to make reruns idempotent. Hits after the last loaded day are left to their own
        daily loads. Distinct counts are not additive; use `restate` for those.
        """
        table = warehouse.table(self.spec)
        applied_ids = table.marks.get(LATE_DELIVERIES, [])
        watermark = self.loaded_through(table)
        if watermark is not None and delivery_id not in applied_ids:
            stored_df = table.read(traffic.months(late_events, "user_id"))
            late_df = replace(self, metrics=["site_hits"]).rows(late_events, watermark)
            marks = {LATE_DELIVERIES: [*applied_ids, delivery_id]}
            table.upsert(self.arrays.add(stored_df, late_df), marks=marks)
        return table

    def _as_stored(self, table: Table) -> "UserArrays":
        return replace(
            self, metrics=sorted({*self.metrics, *table.marks.get(ADDED_METRICS, ())})
        )


@dataclass(frozen=True)
class HostArrays(ArrayModel):
    """Daily hits and distinct users per host and month. Both exclude anonymous hits."""

    def daily(self, events: DataFrame) -> DataFrame:
        grouped = _aggregate_host_visits(events).groupBy("host", "day")
        return grouped.agg(
            F.sum("hits").alias("hit_array"), count("*").alias("unique_visitors")
        )

    def latest_day(self, events: DataFrame) -> date | None:
        return traffic.latest_day(events, "host", "user_id")


USER_ARRAYS = UserArrays(
    TableSpec(
        name="array_metrics",
        columns={
            "user_id": "bigint",
            "month_start": "date",
            "metric_name": "string",
            "metric_array": "array<float>",
        },
        key=("user_id", "month_start", "metric_name"),
        partition_by="month_start",
    ),
    MonthlyArrays(["user_id", "metric_name"], "month_start", ["metric_array"]),
)

HOST_ARRAYS = HostArrays(
    TableSpec(
        name="host_activity_reduced",
        columns={
            "month": "date",
            "host": "string",
            "hit_array": "array<int>",
            "unique_visitors": "array<int>",
        },
        key=("host", "month"),
        partition_by="month",
    ),
    MonthlyArrays(["host"], "month", ["hit_array", "unique_visitors"], dense=False),
)

DENSE_HOST_ARRAYS = HostArrays(
    replace(HOST_ARRAYS.spec, name="host_activity_dense"),
    replace(HOST_ARRAYS.arrays, dense=True),
)

HOST_MONTHS = replace(
    HOST_ARRAYS.spec,
    name="host_months",
    columns={**HOST_ARRAYS.spec.columns, "monthly_visitors": "bigint"},
)


def backfill_host_months(
    warehouse: Warehouse, events: DataFrame, end_date: date | None
) -> Table:
    """Overwrite `HOST_MONTHS` with dense arrays and monthly distinct user counts.

    Daily distinct counts are not additive, so each user is counted on their first active day per
    host and month. This needs only a single pass over the log.
    """
    is_first = "day = min(day) OVER (PARTITION BY host, user_id, trunc(day, 'month')) AS is_first"
    daily_df = (
        _aggregate_host_visits(traffic.filter_through_day(events, end_date))
        .selectExpr("*", is_first)
        .groupBy("host", "day")
        .agg(
            F.sum("hits").alias("hit_array"),
            count("*").alias("unique_visitors"),
            count_if("is_first").alias("newcomers"),
        )
    )
    dense = DENSE_HOST_ARRAYS.arrays
    monthly_df = replace(dense, arrays=[*dense.arrays, "newcomers"]).build(
        daily_df, end_date
    )
    table = warehouse.table(HOST_MONTHS)
    table.replace(monthly_df.withColumn("monthly_visitors", array_sum("newcomers")))
    return table


def _aggregate_host_visits(events: DataFrame) -> DataFrame:
    """Count `hits` per host, day and user. Grouping by user also mitigates skew from hot hosts."""
    grouped = traffic.hits(events, "host", "user_id").groupBy("host", "day", "user_id")
    return grouped.agg(expr(traffic.hit_count_sql(events)).alias("hits"))
