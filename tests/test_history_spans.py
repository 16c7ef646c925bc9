"""Test span compression, which lets SCD histories sort spans instead of individual periods."""

from random import Random

from stratafold.operators.scd import Type2History
from tests.support import make_df, rows_of

HISTORY = Type2History(["id"], ["state"], "since", "until")
STATES_SCHEMA = "id int, state string, period int"


def test_unchanged_state_produces_single_span(spark):
    states = make_df(
        spark, STATES_SCHEMA, [(1, "idle", period) for period in range(1996, 2023)]
    )
    assert rows_of(HISTORY.spans(states, "period")) == [(1, "idle", 1996, 2022)]


def test_merged_spans_match_full_build_across_gaps_nulls_and_bitmask_boundaries(spark):
    rng = Random(0)
    rows = [(0, "idle", period) for period in range(-130, 130)] + [
        (key, rng.choice(["idle", "idle", "busy", None]), period)
        for key in (1, 2, None)
        for period in (-(2**31), *range(-130, 130), 2**31 - 1)
        if rng.random() < 0.9
    ]
    states = make_df(spark, STATES_SCHEMA, rows)
    actual = HISTORY.merge(HISTORY.spans(states, "period"))
    expected = HISTORY.build(states, "period")
    assert (actual.dtypes, rows_of(actual)) == (expected.dtypes, rows_of(expected))
    assert rows_of(actual.where("id = 0")) == [(0, "idle", -130, 129, 1)]
