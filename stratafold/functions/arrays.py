"""Arithmetic on arrays of daily counts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def array_sum(counts_col: str) -> Column:
    """Sum an array of counts as an exact integer, even if they are stored as floats."""
    return expr(
        f"aggregate(`{counts_col}`, 0L, (total, count) -> total + CAST(count AS BIGINT))"
    )
