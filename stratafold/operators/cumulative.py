"""Cumulative snapshots: one row per entity and period, with the history to date in an array."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    lead,
    least,
    lit,
    max_by,
    reverse,
    sequence,
    sort_array,
    struct,
)

from stratafold.operators.skew import HotKeys

Period = int | date


@dataclass(frozen=True)
class Cumulative:
    """Column configuration for a cumulative table, with incremental and backfill builders.

    Both builders expect at most one row per entity and period, whose array holds only that
    period's items. Every window partition is therefore bounded by the number of periods.

    Attributes:
        keys: The non-null columns that identify an entity.
        period: The input period column, an integer or a date.
        history: The history array column.
        as_of: The output column for the snapshot period.
        newest_first: Whether new items are prepended to the array.
    """

    keys: Sequence[str]
    period: str
    history: str
    as_of: str
    newest_first: bool = False

    def step(
        self,
        previous_df: DataFrame,
        current_df: DataFrame,
        period: Period,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Build the snapshot for `period` from the previous snapshot and the current rows.

        The result has a row for every entity in either input. `carried` columns keep their
        previous value where the new one is null; the other columns of `current_df` are null for
        inactive entities.
        """
        prior_df = previous_df.select(
            *self.keys, struct(self.history, *carried).alias("_before")
        )
        prior = col("_before")
        arrays = [
            coalesce(prior[self.history], array()),
            coalesce(self.history, array()),
        ]
        merged_cols = {
            **{name: coalesce(name, prior[name]) for name in carried},
            self.history: concat(*(reversed(arrays) if self.newest_first else arrays)),
            self.as_of: lit(period),
        }
        return (
            prior_df.join(current_df, list(self.keys), "full")
            .withColumns(merged_cols)
            .drop("_before")
        )

    def backfill(
        self,
        df: DataFrame,
        first: Period,
        last: Period,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Build every snapshot from `first` to `last`.

        An entity appears from its earliest row onward, and its other columns come from its latest
        row as of each snapshot. Only the input is shuffled: a history is built once per active
        period and forward-filled over inactive ones. This puts all of an entity's snapshots in
        one task, so to avoid skew, those of `hot_keys` are shuffled and aggregated individually.
        """
        df = df.where(col(self.period) <= last)
        if hot_keys:
            non_hot_df = self.backfill(df.where(~hot_keys.is_hot), first, last)
            return non_hot_df.unionByName(
                self._one_by_one(df.where(hot_keys.is_hot), first, last)
            )
        window = Window.partitionBy(*self.keys).orderBy(self.period)
        running_history = collect_list(self.history).over(window)
        cumulative_df = df.withColumn(self.history, self._joined(running_history))
        return forward_fill_periods(
            cumulative_df, self.keys, self.period, self.as_of, last, first
        )

    def _one_by_one(self, df: DataFrame, first: Period, last: Period) -> DataFrame:
        snapshot_periods = sequence(greatest(self.period, lit(first)), lit(last))
        arrays = sort_array(collect_list(struct(self.period, self.history)))[
            self.history
        ]
        other_cols = [
            name for name in df.columns if name not in (*self.keys, self.history)
        ]
        return (
            df.withColumn(self.as_of, explode(snapshot_periods))
            .groupBy(*self.keys, self.as_of)
            .agg(
                self._joined(arrays).alias(self.history),
                *(max_by(name, self.period).alias(name) for name in other_cols),
            )
        )

    def _joined(self, arrays: Column) -> Column:
        return reverse(flatten(arrays)) if self.newest_first else flatten(arrays)


def forward_fill_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    as_of_col: str,
    last: Period,
    first: Period | None = None,
) -> DataFrame:
    """Repeat each row for every period until its entity's next row, within `first` to `last`."""
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    bounds = {
        "_since": greatest(period_col, lit(first)),
        "_until": least(next_period - 1, lit(last)),
    }
    return (
        df.withColumns(bounds)
        .where("_since <= _until")
        .withColumn(as_of_col, expr("explode(sequence(_since, _until))"))
        .drop(*bounds)
    )
