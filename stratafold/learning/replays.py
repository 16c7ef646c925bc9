"""Backtest windows for building training examples as of earlier dates with known outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stratafold.scratch import stage_with_totals

LOOK_BACK_DAYS = 28


def expand_backtest_windows(
    daily_df: DataFrame, today: date, offsets: Sequence[int]
) -> tuple[DataFrame, str]:
    """Replicate each row for `today` and for each backtest offset.

    Adds `replay`, the offset in days, and `age`, the days from the row's date to that cutoff.
    Also returns a SQL expression for the ages in each window's four-week lookback that have any
    log data. Near the start of the log there are few, and missing data must not be mistaken for
    inactivity.
    """
    age = f"datediff(DATE '{today}', day)"
    in_range = f"{age} BETWEEN 0 AND {max(offsets) + LOOK_BACK_DAYS}"
    df, totals, _ = stage_with_totals(
        daily_df, ages=f"collect_set(if({in_range}, {age}, NULL))"
    )
    logged_ages = (
        f"CAST(array({', '.join(map(str, sorted(totals['ages'])))}) AS ARRAY<INT>)"
    )
    observed_ages = f"""
        filter(transform({logged_ages}, logged -> logged - replay),
               logged -> logged BETWEEN 0 AND {LOOK_BACK_DAYS - 1})"""
    df = df.selectExpr("*", f"explode(array{(0, *offsets)}) AS replay")
    return df.selectExpr("*", f"{age} - replay AS age"), observed_ages
