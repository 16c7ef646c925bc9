"""Partial-column upserts and classification of upsert outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def build_upsert_rows(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Build upsert rows that insert new keys in full and change only `update_cols` for existing keys."""
    preserved_cols = [
        name for name in existing.columns if name not in (*keys, *update_cols)
    ]
    existing_row = col("_stored")
    preserved_exprs = {
        name: when(existing_row.isNull(), col(name)).otherwise(existing_row[name])
        for name in preserved_cols
    }
    existing_values = existing.select(*keys, struct(*preserved_cols).alias("_stored"))
    return (
        updates.join(existing_values, list(keys), "left")
        .withColumns(preserved_exprs)
        .select(*existing.columns)
    )


def with_upsert_outcome(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an `outcome` of 'inserted', 'updated' or 'untouched' by comparing `after` to `before`."""
    row_values = struct(*after.drop(*keys).columns)
    previous_values = col("_earlier")
    outcome = when(previous_values.isNull(), "inserted").when(
        previous_values == row_values, "untouched"
    )
    # Prevent a broadcast: full rows take far more memory than their file size suggests.
    previous_rows = before.select(*keys, row_values.alias("_earlier")).hint("merge")
    joined = after.join(previous_rows, list(keys), "left")
    return joined.select(*after.columns, outcome.otherwise("updated").alias("outcome"))
