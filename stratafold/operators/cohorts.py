"""Cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stratafold.operators.cumulative import forward_fill_periods


def cohort_retention(
    activity: DataFrame, entity_col: str, period_col: str, last: int, **measures: Column
) -> DataFrame:
    """Compute retention through period `last`, grouping entities by their first active period.

    `activity` has one row per entity and integer period. The result has `cohort`,
    `periods_since`, `cohort_size`, `active` and `retention` for each period from the cohort's
    start, plus the `measures` aggregated over active rows (null for periods with no activity).
    """
    counts_df = (
        activity.withColumn(
            "cohort", F.min(period_col).over(Window.partitionBy(entity_col))
        )
        .groupBy("cohort", period_col)
        .agg(
            count("*").alias("active"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .selectExpr("*", "max(active) OVER (PARTITION BY cohort) AS cohort_size")
    )
    has_activity = f"_as_of = `{period_col}`"
    return forward_fill_periods(
        counts_df, ["cohort"], period_col, "_as_of", last
    ).selectExpr(
        "cohort",
        "_as_of - cohort AS periods_since",
        "cohort_size",
        f"if({has_activity}, active, 0) AS active",
        f"if({has_activity}, active, 0) / cohort_size AS retention",
        *(f"if({has_activity}, `{name}`, NULL) AS `{name}`" for name in measures),
    )
