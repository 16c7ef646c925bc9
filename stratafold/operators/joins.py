"""Many-to-one joins that tolerate skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
A side that was just aggregated by the join key does not, so those joins should use this module.
"""

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from stratafold.operators.skew import SALT_COLUMN, HotKeys
from stratafold.scratch import stage, stage_with_totals
from stratafold.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark sizes `rows` within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def stage_for_join(rows: DataFrame) -> DataFrame:
    """Stage a narrow DataFrame, and hint a sort-merge join if it has too many rows to broadcast.

    Spark estimates size from the files, but keys can take 100 times that space in a hash table.
    """
    staged, totals, _ = stage_with_totals(rows, rows="count(*)")
    return staged if totals["rows"] <= MAX_BROADCAST_ROWS else staged.hint("merge")


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows` to a `dimension` that has few rows per key and shares only the key columns.

    A dimension within the session's broadcast threshold is joined directly. A larger one is staged
    first, which gives it accurate size statistics, so it may still be broadcast. Otherwise it comes
    directly from a shuffle, so AQE can split hot and null keys. `rows` is read only once.
    """
    if not fits_broadcast(dimension):
        dimension = stage(dimension)
    if condition is None:
        return rows.join(dimension, list(keys), how)
    key_aliases = {key: f"_their_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = rows.join(
        dimension.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


def with_group_totals(
    rows: DataFrame, aggregations: Mapping[tuple[str, ...], Sequence[str]]
) -> DataFrame:
    """Add group-level aggregates to each row.

    `aggregations` maps non-null grouping keys to aliased SQL aggregate expressions. A window would
    give the same result, but would process each group in a single task. `rows` is read once per
    grouping plus once for the join, so it should be materialized.
    """
    result = rows
    for keys, agg_exprs in aggregations.items():
        result = lookup_join(
            result, rows.groupBy(*keys).agg(*map(expr, agg_exprs)), keys
        )
    return result


class Links:
    """A cached table of distinct rows that an iterative job repeatedly joins on the same keys.

    The rows are salted, partitioned, sorted and cached once, so each iteration shuffles and sorts
    only its own values, in a sort-merge join that can spill. Pass staged rows so that partitions on
    a lost executor are rebuilt from shared storage. Use as a context manager to release the cache.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._hot = HotKeys.find(rows, keys)
        self._rows = (
            self._hot.spread(rows, by=xxhash64(*rows.columns))
            .repartition(
                get_shuffle_partitions(rows.sparkSession), *self._hot.join_keys
            )
            .sortWithinPartitions(*self._hot.join_keys)
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )

    def join(self, values: DataFrame) -> DataFrame:
        """Inner join the cached rows to `values`, which must have at most one row per key."""
        values = self._hot.replicate(values).hint("merge")
        return self._rows.join(values, self._hot.join_keys).drop(SALT_COLUMN)

    def __enter__(self) -> "Links":
        return self

    def __exit__(self, *error: object) -> None:
        self._rows.unpersist()
