"""Reduced fact tables: one row per entity and month, with daily values stored in arrays."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    date_add,
    exists,
    expr,
    last_day,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    trunc,
)

MAX_DAYS_IN_MONTH = 31


@dataclass(frozen=True)
class MonthlyArrays:
    """The schema of a monthly array table and the operations on it.

    Daily input has one row per entity and `day`, with each value in a column named after its
    target array. An entity-month group therefore never exceeds 31 rows.

    Attributes:
        keys: The non-null columns that identify an entity.
        month: The column holding the first day of the month.
        arrays: The array columns.
        dense: Whether inactive days are zero-filled, so that array position gives the day of the
            month. Otherwise they are omitted.
    """

    keys: Sequence[str]
    month: str
    arrays: Sequence[str]
    dense: bool = True

    def build(self, daily: DataFrame, end_date: date | None = None) -> DataFrame:
        """Build the arrays for all months. Dense arrays stop at month end or `end_date`, if earlier."""
        monthly = daily.groupBy(
            *self.keys, trunc("day", "month").alias(self.month)
        ).agg(sort_array(collect_list(struct("day", *self.arrays))).alias("_days"))
        array_exprs = {name: f"_days.`{name}`" for name in self.arrays}
        if self.dense:
            calendar = sequence(self.month, least(last_day(self.month), lit(end_date)))
            monthly = monthly.withColumns(
                {"_calendar": calendar, "_active": col("_days.day")}
            )
            day_index = "CAST(array_position(_active, day) AS INT) - 1"
            array_exprs = {
                name: f"transform(_calendar, day -> coalesce(get(_days, {day_index}).`{name}`, 0))"
                for name in self.arrays
            }
        columns = (
            expr(f"{array_expr} AS `{name}`")
            for name, array_expr in array_exprs.items()
        )
        return monthly.select(*self.keys, self.month, *columns)

    def step(self, existing: DataFrame, daily: DataFrame, day: date) -> DataFrame:
        """Merge the values for `day` into the `existing` rows and return all rows for that month.

        Dense arrays are zero-padded up to the day's position, where the value is written. Sparse
        arrays are append-only, so each day must be applied exactly once, in order.
        """
        month = day.replace(day=1)
        month_rows = existing.where(col(self.month) == month).select(
            *self.keys, *self.arrays
        )
        day_values = daily.where(col("day") == day).select(
            *self.keys, struct(*self.arrays).alias("_today")
        )
        updated_arrays = (
            expr(f"{self._with_day(name, day)} AS `{name}`") for name in self.arrays
        )
        joined = month_rows.join(day_values, list(self.keys), "full")
        return joined.select(*self.keys, lit(month).alias(self.month), *updated_arrays)

    def overwrite(
        self, existing: DataFrame, daily: DataFrame, day: date, end_date: date
    ) -> DataFrame:
        """Overwrite the values for `day` and return its month's rows, as dense arrays to `end_date`.

        Entities left with only zeros are dropped.
        """
        length = F.day(least(last_day(self.month), lit(end_date)))
        zeros = array_repeat(lit(0), length)
        padded = {name: F.slice(concat(name, zeros), 1, length) for name in self.arrays}
        has_values = exists(concat(*self.arrays), lambda value: value != 0)
        return self.step(existing, daily, day).withColumns(padded).where(has_values)

    def add(
        self,
        existing: DataFrame,
        increments: DataFrame,
        running_totals: Collection[str] = (),
    ) -> DataFrame:
        """Return each row of dense `increments` with its `existing` row added element-wise.

        Non-zero elements of the arrays in `running_totals` already include the existing value.
        """

        def merge_array(name: str) -> Column:
            merge_expr = (
                "greatest(new, old)"
                if name in running_totals
                else "nvl(new, 0) + nvl(old, 0)"
            )
            old_array = f"coalesce(_stored.`{name}`, array())"
            return expr(
                f"zip_with(`{name}`, {old_array}, (new, old) -> {merge_expr}) AS `{name}`"
            )

        join_keys = [*self.keys, self.month]
        existing_arrays = existing.select(
            *join_keys, struct(*self.arrays).alias("_stored")
        )
        return increments.join(existing_arrays, join_keys, "left").select(
            *join_keys, *map(merge_array, self.arrays)
        )

    def daily_totals(
        self, df: DataFrame, array_col: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum dense arrays element-wise into a `total` per `by` and `day`.

        The arrays are summed before they are exploded, so only a few rows are shuffled.
        Do not use this for distinct counts, which are not additive.
        """
        sums = ", ".join(
            f"sum(get(`{array_col}`, {index}))" for index in range(MAX_DAYS_IN_MONTH)
        )
        return (
            df.groupBy(*by, self.month)
            .agg(expr(f"array({sums}) AS _totals"))
            .selectExpr("*", "posexplode(_totals) AS (_place, total)")
            .where("total IS NOT NULL")
            .select(*by, date_add(self.month, "_place").alias("day"), "total")
        )

    def _with_day(self, name: str, day: date) -> str:
        old_array = f"coalesce(`{name}`, array())"
        new_value = f"_today.`{name}`"
        if not self.dense:
            return (
                f"concat({old_array}, if(_today IS NULL, array(), array({new_value})))"
            )
        prefix = (
            f"slice(concat({old_array}, array_repeat(0, {day.day})), 1, {day.day - 1})"
        )
        suffix = f"slice({old_array}, {day.day + 1}, {MAX_DAYS_IN_MONTH})"
        return f"concat({prefix}, array(coalesce({new_value}, 0)), {suffix})"
