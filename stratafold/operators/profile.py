"""Single-pass data profiling, for exploring a table before choosing its keys and grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, spark_partition_id

# Sketches are merged in two stages, so no task receives a sketch from every task of a large scan.
MERGE_GROUPS = 256

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 100) -> DataFrame:
    """Return the first `limit` rows in order. Each task keeps its top rows, avoiding a full sort."""
    return df.orderBy(*order_by).limit(limit)


def get_period_bounds(df: DataFrame, period_col: str) -> DataFrame:
    """Return one row with the first and last period, period count and null-period row count."""
    return (
        df.groupBy(col(period_col).alias("period"))
        .count()
        .selectExpr(
            "min(period) AS first_period",
            "max(period) AS last_period",
            "count(period) AS period_count",
            "coalesce(sum(count) FILTER (WHERE period IS NULL), 0) AS undated_rows",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact `row_count` and `null_count`, and its approximate distinct count."""

    def build_partial_stats(name: str) -> Column:
        # Hash values first because the sketch supports few types and would skip empty strings.
        hashed_value = f"nvl2(`{name}`, xxhash64(`{name}`), NULL)"
        return expr(
            f"""
            struct(count(*) AS total,
                   count_if(`{name}` IS NULL) AS nulls,
                   hll_sketch_agg({hashed_value}, {_DISTINCT_SKETCH_BITS}) AS sketch) AS `{name}`"""
        )

    def merge_partial_stats(name: str) -> Column:
        return expr(f"""
            struct(coalesce(sum(`{name}`.total), 0) AS row_count,
                   coalesce(sum(`{name}`.nulls), 0) AS null_count,
                   hll_sketch_estimate(hll_union_agg(`{name}`.sketch)) AS approx_distinct
            ) AS `{name}`""")

    return (
        df.groupBy(_merge_group_id())
        .agg(*map(build_partial_stats, df.columns))
        .agg(*map(merge_partial_stats, df.columns))
        .unpivot([], df.columns, "column_name", "profile")
        .select("column_name", "profile.*")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return the values, as strings, that make up at least `share` of a column's non-null rows.

    Counts come from frequent-items sketches and are accurate to within `error` times the column's
    `total_hits`. No frequent value is missed, and none below `share - 2 * error` is reported.
    """
    # The sketch's error is at most 3.5 * row count / number of counters.
    num_counters = int(3.5 / error)
    top_k = int(1 / (share - 2 * error)) + 1
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        df.select(*(col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .where("value IS NOT NULL")
        .groupBy("column_name", _merge_group_id())
        .agg(
            expr("count(*) AS seen"),
            expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(expr("sum(seen) AS total_hits"), expr(f"{top_k_expr} AS top"))
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_hits)", "total_hits"
        )
        .where(f"approx_hits >= {share - error}D * total_hits")
    )


def _merge_group_id() -> Column:
    return pmod(spark_partition_id(), MERGE_GROUPS)
