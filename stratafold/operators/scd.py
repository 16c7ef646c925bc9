"""Type 2 slowly changing dimensions (SCD): one row per entity and interval of unchanged state."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lag, lit, struct, when

from stratafold.operators.joins import lookup_join

# Number of periods per bitmask, chosen to leave the sign bit unused.
_MASK_PERIODS = 60


@dataclass(frozen=True)
class Type2History:
    """The schema of an SCD Type 2 table and the operations on it.

    Attributes:
        keys: The columns that identify an entity.
        tracked: The columns tracked for changes. Null is compared like any other value.
        start: The column holding a version's first period.
        end: The column holding a version's last period, inclusive.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    start: str
    end: str

    @property
    def columns(self) -> list[str]:
        """The key, tracked and validity interval columns."""
        return [*self.keys, *self.tracked, self.start, self.end]

    def build(self, snapshots: DataFrame, period_col: str) -> DataFrame:
        """Collapse one row per entity and period into versions, numbered from 1 in `version`.

        A missing period closes a version. The windows and aggregation share one shuffle by entity.
        """
        return self.merge(
            snapshots.withColumns(
                dict.fromkeys((self.start, self.end), col(period_col))
            )
        )

    def spans(self, snapshots: DataFrame, period_col: str) -> DataFrame:
        """Build partial intervals for `merge` from one row per entity and non-null integer period.

        Each state's periods are aggregated into bitmasks, and each run of set bits becomes an
        interval. This needs no sort and produces few rows for entities that rarely change.
        """
        bit_index = f"pmod(`{period_col}`, {_MASK_PERIODS})"
        period_type = dict(snapshots.dtypes)[period_col]
        base_period = expr(f"bigint(`{period_col}`) - {bit_index} AS _base")
        run_length = (
            "bit_count(shiftright(_mask, _place) ^ (shiftright(_mask, _place) + 1)) - 1"
        )
        return (
            snapshots.groupBy(*self.keys, *self.tracked, base_period)
            .agg(expr(f"bit_or(shiftleft(1L, int({bit_index}))) AS _mask"))
            .selectExpr("*", f"explode(sequence(0, {_MASK_PERIODS - 1})) AS _place")
            .where("getbit(_mask & ~shiftleft(_mask, 1), _place) = 1")
            .select(
                *self.keys,
                *self.tracked,
                expr("_base + _place").cast(period_type).alias(self.start),
                expr(f"_base + _place + {run_length} - 1")
                .cast(period_type)
                .alias(self.end),
            )
        )

    def merge(self, spans: DataFrame) -> DataFrame:
        """Merge adjacent `spans` with the same state into versions, numbered from 1 in `version`."""
        window = Window.partitionBy(*self.keys).orderBy(self.start)
        state = struct(*self.tracked)
        is_continuation = (lag(state).over(window) == state) & (
            lag(self.end).over(window) + 1 == col(self.start)
        )
        return (
            spans.withColumn("_opens", when(is_continuation, 0).otherwise(1))
            .withColumn("version", F.sum("_opens").over(window).cast("int"))
            .groupBy(*self.keys, *self.tracked, "version")
            .agg(F.min(self.start).alias(self.start), F.max(self.end).alias(self.end))
            .select(*self.columns, "version")
        )

    def extend(self, history: DataFrame, snapshot: DataFrame, period: int) -> DataFrame:
        """Apply the `snapshot` for `period` to the `history` as of the previous period.

        Only open versions are joined to the snapshot; closed ones pass through without a shuffle.
        An entity missing from the snapshot keeps its last version unchanged, which closes it.
        """
        start = col(self.start)
        end = col(self.end)
        current_period = lit(period)
        state = struct(*self.tracked)
        open_versions = history.where(end == period - 1).select(
            *self.keys, state.alias("_old"), start, end
        )
        new_states = snapshot.select(*self.keys, state.alias("_new"))
        is_unchanged = expr("_old <=> _new")
        old_version = struct(col("_old").alias("_state"), start, end)
        new_version = struct(
            col("_new").alias("_state"),
            when(is_unchanged, start).otherwise(current_period).alias(self.start),
            current_period.alias(self.end),
        )
        versions = when(is_unchanged, array(new_version)).otherwise(
            array(old_version, new_version)
        )
        merged = (
            open_versions.join(new_states, list(self.keys), "full")
            .select(*self.keys, inline(versions))
            .where("_state IS NOT NULL")
            .select(*self.keys, "_state.*", start, end)
        )
        return history.where(end < period - 1).select(*self.columns).unionByName(merged)

    def changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the versions found in only one history, with `change_type` 'removed' or 'added'."""
        removed = old.select(*self.columns, lit(-1).alias("_sign"))
        added = new.select(*self.columns, lit(1).alias("_sign"))
        change_type = "CASE sum(_sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' END AS change_type"
        grouped = removed.unionByName(added).groupBy(*self.columns)
        return grouped.agg(expr(change_type)).where("change_type IS NOT NULL")

    def label(self, facts: DataFrame, history: DataFrame, period_col: str) -> DataFrame:
        """Left join each fact to the version of its entity that was valid in the fact's period."""
        in_interval = col(period_col).between(col(self.start), col(self.end))
        return lookup_join(
            facts, history.select(*self.columns), self.keys, condition=in_interval
        )
