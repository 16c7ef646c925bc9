"""Daily cumulative snapshots of active dates per user, per user and browser, and per host."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratafold.models import traffic
from stratafold.models.snapshots import (
    BUILT_FOR,
    STARTED_EMPTY,
    load_next_period,
    write_seed_partitions,
)
from stratafold.operators.datelists import DateLists
from stratafold.scratch import stage
from stratafold.tables import Table, TableSpec, Warehouse


@dataclass(frozen=True)
class DateListModel:
    """A cumulative date-list table with one partition per daily snapshot.

    `activity` maps web events to rows with the date-list key columns and a `day` column.
    """

    spec: TableSpec
    lists: DateLists
    activity: Callable[[DataFrame], DataFrame]

    def snapshots(self, events: DataFrame, first: date, last: date) -> DataFrame:
        """Compute the snapshots for days `first` to `last` from the full event log."""
        activity = self.activity(traffic.filter_through_day(events, last))
        return self.spec.conform(self.lists.snapshots(activity, first, last))

    def backfill(
        self, warehouse: Warehouse, events: DataFrame, first: date, last: date
    ) -> Table:
        """Overwrite the snapshot partitions for days `first` to `last`."""
        rows = self.snapshots(events, first, last)
        return write_seed_partitions(
            warehouse.table(self.spec), rows, traffic.days_between(first, last)
        )

    def rebuild(
        self, warehouse: Warehouse, events: DataFrame, first: date, last: date
    ) -> Table:
        """Overwrite the entire table with the snapshots for days `first` to `last`."""
        table = warehouse.table(self.spec)
        table.replace(
            self.snapshots(events, first, last), {BUILT_FOR: [str(first), str(last)]}
        )
        return table

    def seed(self, warehouse: Warehouse, events: DataFrame, day: date) -> Table:
        """Write an initial snapshot of all days through `day` as the base for incremental loads."""
        return self.backfill(warehouse, events, day, day)

    def load_day(self, warehouse: Warehouse, events: DataFrame, day: date) -> Table:
        """Load the snapshot for `day`, reading only the previous snapshot and that day's hits."""
        key_casts = (
            f"CAST({key} AS {self.spec.columns[key]}) AS {key}"
            for key in self.lists.keys
        )
        daily_activity = self.activity(traffic.filter_on_day(events, day)).selectExpr(
            *key_casts, "day"
        )
        return load_next_period(
            warehouse,
            self.spec,
            day,
            step=lambda previous: self.lists.step(previous, daily_activity, day),
            seed=lambda: self.snapshots(events, day, day),
        )

    def repair(
        self, warehouse: Warehouse, late_events: DataFrame, days: Collection[date]
    ) -> DataFrame:
        """Merge late-arriving hits into the snapshots for `days` without rescanning the event log.

        Returns the inserted and updated rows, with `added_dates` and `is_new_row` columns.
        Unchanged snapshots are not rewritten.
        """
        table = warehouse.table(self.spec)
        late_rows = self.snapshots(late_events, min(days), max(days)).where(
            col("date").isin(*days)
        )
        changed = stage(self.lists.merge(table.read(days), late_rows, on=self.spec.key))
        table.upsert(changed, marks={STARTED_EMPTY: None})
        return changed

    def recomputed(self, table: Table, events: DataFrame) -> DataFrame:
        """Recompute the snapshots for the days stored in `table`, using only `events`."""
        if not (days := self.stored_days(table)):
            return table.read()
        return self.snapshots(events, days[0], days[-1]).where(col("date").isin(*days))

    def stored_days(self, table: Table) -> list[date]:
        """Return the dates of the non-empty snapshots in ascending order."""
        return sorted(map(date.fromisoformat, table.partitions))

    def loaded_through(self, table: Table) -> date | None:
        """Return the date of the latest stored snapshot, or None if there is none."""
        return max(self.stored_days(table), default=None)

    def element_counts(self, table: Table, day: date) -> DataFrame:
        """Return the date-list length, as `elements`, of each row in the snapshot for `day`."""
        return table.read([day]).selectExpr(f"size({self.lists.dates}) AS elements")


USERS = DateListModel(
    TableSpec(
        name="users_cumulated",
        columns={"user_id": "string", "dates_active": "array<date>", "date": "date"},
        key=("user_id", "date"),
        partition_by="date",
        bucket_by=("user_id",),
    ),
    DateLists(["user_id"], "dates_active", newest_first=True),
    lambda events: traffic.hits(events, "user_id"),
)

HOSTS = DateListModel(
    TableSpec(
        name="hosts_cumulated",
        columns={
            "host": "string",
            "date": "date",
            "host_activity_datelist": "array<date>",
        },
        key=("host", "date"),
        partition_by="date",
        bucket_by=("host",),
    ),
    DateLists(["host"], "host_activity_datelist"),
    lambda events: traffic.hits(events, "host"),
)

USER_DEVICES = TableSpec(
    name="user_devices_cumulated",
    columns={
        "user_id": "string",
        "date": "date",
        "browser_type": "string",
        "device_activity_datelist": "array<date>",
    },
    key=("user_id", "browser_type", "date"),
    partition_by="date",
    bucket_by=("user_id", "browser_type"),
)


def build_user_devices_model(devices: DataFrame) -> DateListModel:
    """Build the `USER_DEVICES` model, which looks up each hit's browser in `devices`."""

    def get_browser_activity(events: DataFrame) -> DataFrame:
        device_days = (
            traffic.hits(events, "user_id")
            .select("user_id", "device_id", "day")
            .distinct()
        )
        return traffic.with_browser_name(device_days, devices)

    date_lists = DateLists(["user_id", "browser_type"], "device_activity_datelist")
    return DateListModel(USER_DEVICES, date_lists, get_browser_activity)
