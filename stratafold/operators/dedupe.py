"""Duplicate key detection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, each with its `row_count`."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).where("row_count > 1")


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames with the same columns have equal rows, counting duplicates."""
    signed_df = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    diff_df = signed_df.groupBy(*left.columns).agg(F.sum("_sign").alias("_balance"))
    return diff_df.where("_balance != 0").isEmpty()


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the maximum row per key, returning the keys and `columns` (default: all).

    Rows are compared in schema column order with nulls lowest, so the result is independent of
    input order and partitioning. Partial aggregation keeps one candidate per key in each task
    before the shuffle, regardless of the number of duplicates. Columns after the last requested
    one are pruned, since they could only break ties between rows with identical output.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    output_cols = non_key_cols if columns is None else columns
    if not output_cols:
        return df.select(*keys).distinct()
    ordering_cols = non_key_cols[: max(map(non_key_cols.index, output_cols)) + 1]
    max_df = df.groupBy(*keys).agg(F.max(struct(*ordering_cols)).alias("_row"))
    return max_df.select(*keys, "_row.*").drop(*(set(ordering_cols) - set(output_cols)))
