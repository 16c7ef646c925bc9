"""Seven-day forecast of daily hits per host."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, lit

from stratafold.learning.linear import fit_huber_regression
from stratafold.learning.replays import LOOK_BACK_DAYS, expand_backtest_windows
from stratafold.models import traffic
from stratafold.scratch import stage

# Training cutoffs, in days before today. Each is far enough back for its forecast week to be over.
BACKTEST_OFFSETS = tuple(7 * week for week in range(1, 8))

# Offsets are whole weeks, so each `ahead` is a fixed weekday and its weight captures seasonality.
FEATURES = {
    "coalesce(last_week - level, 0)": 0.3,
    "coalesce(same_weekday - level, 0)": 0.3,
    **{f"if(ahead = {ahead}, level, 0)": 0.2 for ahead in range(1, 8)},
}


def forecast_hits(events: DataFrame, today: date) -> DataFrame:
    """Forecast daily hits over the next seven days for each host seen by `today`.

    The baseline is the host's mean over the days covered by the log in the last four weeks. All
    hosts share one correction model. Hosts are weighted inversely to their noise so that the
    largest do not dominate, and backtest windows are weighted by log coverage. Days after `today`
    only populate `actual_hits`.
    """
    daily_hits = traffic.hits(events, "host", "user_id").groupBy("host", "day").count()
    windowed_hits, observed_ages = expand_backtest_windows(
        daily_hits, today, BACKTEST_OFFSETS
    )

    def mean_hits_sql(condition: str) -> str:
        hits = (
            f"sum(if(age BETWEEN 0 AND {LOOK_BACK_DAYS - 1} AND {condition}, count, 0))"
        )
        return f"try_divide({hits}, size(filter({observed_ages}, age -> {condition})))"

    horizon_structs = ", ".join(
        f"""struct({ahead} AS ahead, sum(if(age = -{ahead}, count, 0)) AS label,
                   {mean_hits_sql(f"age % 7 = {7 - ahead}")} AS same_weekday)"""
        for ahead in range(1, 8)
    )
    examples = stage(
        windowed_hits.groupBy("host", "replay")
        .agg(
            expr("max(age) >= 0 AS is_known"),
            expr(f"coalesce({mean_hits_sql('true')}, 0) AS level"),
            expr(f"{mean_hits_sql('age < 7')} AS last_week"),
            expr(f"greatest(size({observed_ages}), 1) / {LOOK_BACK_DAYS} AS coverage"),
            expr(f"array({horizon_structs}) AS days"),
        )
        .where("is_known")
        .selectExpr("host", "replay", "level", "last_week", "coverage", "inline(days)")
    )
    noise = "3 * sqrt(1 + level) / coverage"
    prediction = fit_huber_regression(
        examples.where("replay > 0"), "level", FEATURES, noise
    )
    return examples.where("replay = 0").select(
        "host",
        date_add(lit(today), "ahead").alias("forecast_date"),
        col("label").alias("actual_hits"),
        prediction.alias("predicted_hits"),
    )
