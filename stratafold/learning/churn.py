"""Churn prediction for recently active users."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stratafold.learning.linear import fit_logistic_regression
from stratafold.learning.replays import LOOK_BACK_DAYS, expand_backtest_windows
from stratafold.scratch import stage

HORIZON_DAYS = 14

# Training cutoffs, in days before today. Each is far enough back for its labels to be known.
BACKTEST_OFFSETS = tuple(HORIZON_DAYS + 7 * week for week in range(4))

# Priors: a typical user visits about once a week and stays active for about two months.
TYPICAL_GAP_DAYS = 7
TYPICAL_LIFETIME_DAYS = 60

FEATURES = {
    "1": 0.5,
    "newest": 0.1,
    "log1p(in_14)": 0.5,
    f"log1p(in_28 * {LOOK_BACK_DAYS} / observed)": 0.5,
    "log((days - 0.5D) / (oldest + 4))": 0.5,
    "newest * days / span": 0.2,
    "int(days = 1)": 0.5,
    "least(oldest / observed, 1)": 0.5,
}


def predict_churn(user_days: DataFrame, today: date) -> DataFrame:
    """Predict the probability of no hits in the next two weeks for users active in the last two.

    The baseline assumes that each user visits at an individual rate and may drop out permanently
    after any visit (Fader, Hardie and Lee, 2005). The model learns a correction from the backtest
    windows, each weighted by the log's coverage of its four-week lookback.

    `user_days` holds distinct (`user_id`, `day`) pairs. Days after `today` only populate the
    ground-truth `churned` column and never leak into the features or training labels.
    """
    windowed_days, observed_ages = expand_backtest_windows(
        user_days, today, BACKTEST_OFFSETS
    )
    examples = stage(
        windowed_days.groupBy("user_id", "replay")
        .agg(
            expr("min(age) FILTER (WHERE age >= 0) AS newest"),
            expr("max(age) AS oldest"),
            expr("count_if(age >= 0) AS days"),
            expr("count_if(age BETWEEN 0 AND 13) AS in_14"),
            expr("count_if(age BETWEEN 0 AND 27) AS in_28"),
            expr(f"int(count_if(age BETWEEN -{HORIZON_DAYS} AND -1) = 0) AS label"),
        )
        .where(f"newest < {HORIZON_DAYS}")
        .selectExpr("*", f"size({observed_ages}) AS observed")
        .selectExpr("*", f"oldest - newest + {TYPICAL_GAP_DAYS} AS span")
    )
    p_survival = f"exp(-least(span / days / {TYPICAL_LIFETIME_DAYS}, 30))"
    p_inactive_to_date, p_inactive_to_horizon = (
        f"pow(span / (span + newest + {days_ahead}), days)"
        for days_ahead in (0, HORIZON_DAYS)
    )
    baseline = f"""
        log(1 - {p_survival} + {p_survival} * {p_inactive_to_horizon})
        - log({p_survival} * ({p_inactive_to_date} - {p_inactive_to_horizon}))"""
    coverage = f"pow(observed / {LOOK_BACK_DAYS}, 2)"
    p_churn = fit_logistic_regression(
        examples.where("replay > 0"), baseline, FEATURES, coverage
    )
    return examples.where("replay = 0").select(
        "user_id", expr("label = 1 AS churned"), p_churn.alias("churn_probability")
    )
