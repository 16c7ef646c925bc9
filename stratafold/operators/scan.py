"""Skew-tolerant running aggregates (prefix scans) over each entity's ordered rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    lead,
    spark_partition_id,
    when,
)

from stratafold.operators.skew import HotKeys
from stratafold.scratch import stage
from stratafold.session import get_shuffle_partitions


def with_running_state(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summarize: Callable[[DataFrame, WindowSpec], DataFrame],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `state`, the entity's running aggregate through each row, and an `is_last` row flag.

    `summarize(df, window)` adds the state using window functions. `combine(earlier, later)`
    merges the states of two adjacent row ranges. Keys must be non-null and `order_by` must be
    unique within an entity.

    Each regular entity is processed in one window partition. Hot keys are range-partitioned by
    `order_by` and aggregated in parallel, then each range is combined with the state of all
    preceding ranges.
    """

    def compute_state(subset: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        is_last = lead(partition_cols[0]).over(window).isNull().alias("is_last")
        return summarize(subset, window).select(*subset.columns, "state", is_last)

    df = stage(df)
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return compute_state(df, *keys)
    ranges = (
        df.where(hot_keys.is_hot)
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *keys, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    hot_key_states = _merge_range_states(
        stage(compute_state(ranges, *keys, "_range")), keys, combine
    )
    return compute_state(df.where(~hot_keys.is_hot), *keys).unionByName(hot_key_states)


def _merge_range_states(
    ranges: DataFrame, keys: Sequence[str], combine: Callable[[Column, Column], Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_range")
    preceding_states = collect_list("state").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_expr = aggregate(
        expr("slice(_earlier, 2, size(_earlier))"), get("_earlier", 0), combine
    )
    range_prefixes = (
        ranges.where("is_last")
        .withColumns(
            {"_earlier": preceding_states, "_next": lead("_range").over(window)}
        )
        .select(*keys, "_range", "_next", prefix_expr.alias("_carry"))
    )
    local_state = col("state")
    prefix_state = col("_carry")
    columns = {
        "state": when(prefix_state.isNull(), local_state).otherwise(
            combine(prefix_state, local_state)
        ),
        "is_last": expr("is_last AND _next IS NULL"),
    }
    # Safe to broadcast at any data size: there are fewer rows than shuffle partitions plus hot keys.
    joined = ranges.join(broadcast(range_prefixes), [*keys, "_range"])
    return joined.withColumns(columns).drop("_range", "_next", "_carry")
