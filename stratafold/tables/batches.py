"""Bulk appends in which each batch is accepted or rejected atomically."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stratafold.scratch import stage_with_totals
from stratafold.tables.table import Table


def append_valid_batches(table: Table, df: DataFrame) -> DataFrame:
    """Append the valid batches in `df` and return a validation report covering every batch.

    A batch is one partition's rows. It is rejected if any key contains a null, is duplicated or
    already exists in the table. The report has the partition column, `offered_rows`,
    `null_key_rows`, `repeated_keys`, `stored_keys` and `accepted`. All batches are validated in
    one aggregation, each against its own partition only, and accepted ones are committed together.
    """
    partition_col = table.spec.partition_by
    key_cols = table.spec.key
    key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key_cols)
    df, totals, _ = stage_with_totals(
        df, batches=f"collect_set(array(string(`{partition_col}`)))"
    )
    incoming_keys = df.select(partition_col, *key_cols, lit(True).alias("is_new"))
    existing = table.read(value for [value] in totals["batches"])
    existing = existing.select(partition_col, *key_cols, lit(False).alias("is_new"))
    validation_df = (
        incoming_keys.union(existing)
        .groupBy(partition_col, *key_cols)
        .agg(
            expr("count_if(is_new) AS copies"), expr("bool_or(NOT is_new) AS is_stored")
        )
        .where("copies > 0")
        .groupBy(partition_col)
        .agg(
            expr("sum(copies) AS offered_rows"),
            expr(f"sum(if({key_not_null}, 0, copies)) AS null_key_rows"),
            expr(f"count_if({key_not_null} AND copies > 1) AS repeated_keys"),
            expr("count_if(is_stored) AS stored_keys"),
        )
        .selectExpr("*", "null_key_rows + repeated_keys + stored_keys = 0 AS accepted")
    )
    report = stage_with_totals(validation_df, batches="count_if(accepted)")
    if report.totals["batches"]:
        valid_batches = report.rows.where("accepted").select(
            col(partition_col).alias("_sound")
        )
        table.append(
            df.join(
                valid_batches, col(partition_col).eqNullSafe(col("_sound")), "left_semi"
            )
        )
    return report.rows
