"""Date lists: daily snapshots of all the days on which an entity was active."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    greatest,
    isnull,
    lit,
    sort_array,
)

from stratafold.operators.cumulative import Cumulative


@dataclass(frozen=True)
class DateLists:
    """Column configuration and operations for a date-list table.

    Activity rows contain the keys and a `day`, and may include duplicates. They are deduplicated
    before the first shuffle, so even a hot key contributes at most one row per day and task.

    Attributes:
        keys: The non-null columns that identify an entity.
        dates: The date array column. The snapshot date is in `date`.
        newest_first: Whether the dates are sorted in descending order.
    """

    keys: Sequence[str]
    dates: str
    newest_first: bool = False

    @property
    def _cumulative(self) -> Cumulative:
        return Cumulative(self.keys, "_period", self.dates, "date", self.newest_first)

    def collect(self, activity: DataFrame) -> DataFrame:
        """Collect each entity's distinct active days into a sorted array."""
        sorted_days = sort_array(collect_list("day"), asc=not self.newest_first)
        distinct_df = activity.select(*self.keys, "day").distinct()
        return distinct_df.groupBy(*self.keys).agg(sorted_days.alias(self.dates))

    def snapshots(self, activity: DataFrame, first: date, last: date) -> DataFrame:
        """Build the snapshots from `first` to `last`, each covering all activity up to its date."""
        activity = activity.where(col("day") <= last)
        if first == last:
            return self.collect(activity).withColumn("date", lit(last))
        # Days before `first` have no snapshot of their own, so group them into the row for `first`.
        by_period_df = (
            activity.select(*self.keys, "day")
            .distinct()
            .repartition(*self.keys)
            .groupBy(*self.keys, greatest("day", lit(first)).alias("_period"))
            .agg(sort_array(collect_list("day")).alias(self.dates))
        )
        return self._cumulative.backfill(by_period_df, first, last).drop("_period")

    def step(self, previous_df: DataFrame, activity: DataFrame, day: date) -> DataFrame:
        """Build the snapshot for `day` from the previous one, carrying inactive entities forward."""
        active_keys = activity.where(col("day") == day).select(*self.keys).distinct()
        current_df = active_keys.withColumn(self.dates, array(lit(day)))
        return self._cumulative.step(previous_df, current_df, day)

    def merge(
        self, stored_df: DataFrame, incoming_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Return the rows that merging `incoming_df` into `stored_df` would insert or update.

        Each row has the merged date list, the `added_dates` missing from the stored row, and
        `is_new_row`. The merge is idempotent: merging the same days again returns no rows.
        """
        stored_dates = coalesce("_stored", array())
        all_dates = sort_array(
            array_union(self.dates, stored_dates), asc=not self.newest_first
        )
        columns = {
            self.dates: all_dates,
            "added_dates": array_except(self.dates, stored_dates),
            "is_new_row": isnull("_stored"),
        }
        return (
            incoming_df.join(
                stored_df.select(*on, col(self.dates).alias("_stored")),
                list(on),
                "left",
            )
            .withColumns(columns)
            .where("size(added_dates) > 0")
            .drop("_stored")
        )
