"""Shared load logic for tables with one partition per period."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stratafold.operators.cumulative import Period
from stratafold.operators.dedupe import have_same_rows
from stratafold.operators.scd import Type2History
from stratafold.operators.unions import union_all
from stratafold.scratch import stage
from stratafold.tables import ChangedPeriod, MissingPeriod, Table, TableSpec, Warehouse

# Table metadata keys (`Table.marks`): the period range of the last full rebuild, and the period
# loaded without a previous snapshot. SCD tables also list their versions, which may have no rows.
BUILT_FOR = "built_for"
STARTED_EMPTY = "started_empty"
VERSIONS = "versions"


def write_seed_partitions(
    table: Table, df: DataFrame, periods: Sequence[Period]
) -> Table:
    """Write partitions computed from all earlier input, as a baseline for incremental loads."""
    table.replace_partitions(df, periods, {STARTED_EMPTY: None})
    return table


def load_next_period(
    warehouse: Warehouse,
    spec: TableSpec,
    period: Period,
    step: Callable[[DataFrame], DataFrame],
    seed: Callable[[], DataFrame],
) -> Table:
    """Write the partition for `period` by applying `step` to the previous period's partition.

    A table's first period starts from an empty snapshot. Skipping a period would silently reset
    every history, so it raises `MissingPeriod`.

    Reloading the latest period overwrites it. Reloading an earlier period must produce the same
    rows, or later snapshots would become stale. The same applies to a seeded period, whose earlier
    input is not stored: it is compared with a fresh result of `seed`. On a mismatch, nothing is
    written and `ChangedPeriod` is raised.
    """
    table = warehouse.table(spec)
    previous_period = (
        period - timedelta(days=1) if isinstance(period, date) else period - 1
    )
    stored_periods = _get_stored_periods(table, like=period)
    is_first = not stored_periods or period == min(stored_periods)
    if not is_first and previous_period not in stored_periods:
        raise MissingPeriod(
            f"{spec.name} has no snapshot of {previous_period} to build on"
        )

    is_seeded = (
        bool(stored_periods)
        and is_first
        and table.marks.get(STARTED_EMPTY) != str(period)
    )
    snapshot_df = seed() if is_seeded else step(table.read([previous_period]))
    if is_seeded or period < max(stored_periods, default=period):
        if not have_same_rows(spec.conform(snapshot_df), table.read([period])):
            raise ChangedPeriod(
                f"{period} has changed in {spec.name}; restate or reset the table"
            )
    elif is_first:
        table.replace_partitions(snapshot_df, [period], {STARTED_EMPTY: str(period)})
    else:
        bucketed = bool(warehouse.bucketed and spec.bucket_by)
        table.replace_partitions(snapshot_df, [period], bucketed=bucketed)
    return table


def read_snapshot(table: Table, period: Period) -> DataFrame:
    """Read the snapshot for `period`, raising `MissingPeriod` if it was never loaded."""
    stored_periods = _get_stored_periods(table, like=period)
    built_range = table.marks.get(BUILT_FOR)
    serialized_period = period.isoformat() if isinstance(period, date) else period
    is_built = (
        bool(built_range) and built_range[0] <= serialized_period <= built_range[-1]
    )
    if not table.exists or (
        stored_periods and period not in stored_periods and not is_built
    ):
        raise MissingPeriod(f"{table.spec.name} has no snapshot of {period}")
    return table.read([period])


def recompute_yearly_snapshots(
    table: Table,
    backfill: Callable[[int, int], DataFrame],
    seed: Callable[[int], DataFrame],
    step: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Recompute every yearly snapshot of `table` using the method that originally built it."""
    stored_years = sorted(map(int, table.partitions))
    if built_range := table.marks.get(BUILT_FOR):
        base_year = built_range[-1]
        snapshot_dfs = [stage(backfill(*built_range))]
    elif stored_years:
        base_year = stored_years[0]
        snapshot_dfs = [stage(seed(stored_years[0]))]
    else:
        return table.read()
    for year in range(base_year, max(stored_years, default=base_year)):
        previous_df = snapshot_dfs[-1].where(col(table.spec.partition_by) == year)
        snapshot_dfs.append(stage(step(previous_df, year + 1)))
    return union_all(snapshot_dfs)


@dataclass(frozen=True)
class HistoryModel:
    """An SCD Type 2 table that stores each version in a partition keyed by its as-of period.

    The `states` input has one row per entity and period, with the period in the partition column.
    """

    spec: TableSpec
    history: Type2History

    def runs(self, states: DataFrame, as_of: int) -> DataFrame:
        """Compute the SCD rows as of a period from all states up to and including it."""
        period_col = self.spec.partition_by
        scd_df = self.history.merge(
            self.history.spans(states.where(col(period_col) <= as_of), period_col)
        )
        return scd_df.select(*self.history.columns, lit(as_of).alias(period_col))

    def versions(self, table: Table) -> list[int]:
        """Return the as-of periods of the stored versions in ascending order."""
        return sorted({*map(int, table.partitions), *table.marks.get(VERSIONS, ())})

    def first_period(self, warehouse: Warehouse, dimension: TableSpec) -> int | None:
        """Return the first period of the stored history.

        Use the build range of this table or `dimension` if there is one, otherwise the earliest
        SCD row or version.
        """
        table = warehouse.table(self.spec)
        if built_range := table.marks.get(BUILT_FOR) or warehouse.table(
            dimension
        ).marks.get(BUILT_FOR):
            return built_range[0]
        earliest = table.read().agg(F.min(self.history.start)).first()[0]
        return min(self.versions(table), default=None) if earliest is None else earliest

    def backfill(self, warehouse: Warehouse, states: DataFrame, as_of: int) -> Table:
        """Compute and write the version as of a period."""
        table = warehouse.table(self.spec)
        marks = {STARTED_EMPTY: None, VERSIONS: sorted({*self.versions(table), as_of})}
        table.replace_partitions(self.runs(states, as_of), [as_of], marks)
        return table

    def rebuild(
        self, warehouse: Warehouse, states: DataFrame, first: int, as_of: int
    ) -> Table:
        """Replace all versions with one covering `first` to `as_of`, range-partitioned by key."""
        filtered_df = states.where(col(self.spec.partition_by) >= first)
        scd_df = self.runs(filtered_df.repartitionByRange(*self.history.keys), as_of)
        table = warehouse.table(self.spec)
        table.replace(scd_df, {BUILT_FOR: [first, as_of], VERSIONS: [as_of]})
        return table

    def load(self, warehouse: Warehouse, states: DataFrame, as_of: int) -> Table:
        """Load the version for `as_of` from the previous version and that period's states."""
        period_col = self.spec.partition_by

        def extend_history(previous_df: DataFrame) -> DataFrame:
            extended_df = self.history.extend(
                previous_df, states.where(col(period_col) == as_of), as_of
            )
            return extended_df.withColumn(period_col, lit(as_of))

        return load_next_period(
            warehouse,
            self.spec,
            as_of,
            extend_history,
            lambda: self.runs(states, as_of),
        )

    def restate(self, warehouse: Warehouse, states: DataFrame) -> Table:
        """Replace the SCD rows of the entities in `states` in every stored version."""
        table = warehouse.table(self.spec)
        if versions := self.versions(table):
            scd_df = union_all(self.runs(states, as_of) for as_of in versions)
            table.upsert(scd_df, by=self.history.keys)
        return table


def _get_stored_periods(table: Table, like: Period) -> set[Period]:
    return set(
        map(date.fromisoformat if isinstance(like, date) else int, table.partitions)
    )
