"""Test that sketch-based estimates stay within their error bounds of the exact results."""

import pytest

from stratafold.operators.profile import profile_columns
from stratafold.queries import activity, intake, metrics
from stratafold.sources.schemas import SCHEMAS
from tests.support import connect_duckdb, rows_of


@pytest.fixture(params=["odd", "empty", "large"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_visitor_counts_from_stored_sketches_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT host, date_trunc('month', event_time)::DATE AS month,
            count(*), count(DISTINCT user_id)
        FROM web_events
        WHERE host IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY CUBE (host, month)
        HAVING count(*) > 0""")
    expected = {(host, month): counts for host, month, *counts in exact.fetchall()}
    rows = rows_of(metrics.host_visitors_approx(spark, folder))
    assert len(rows) == len(expected)
    for level, host, month, hits, visitors in rows:
        dimensions = [
            name
            for name, value in [("host", host), ("month", month)]
            if value is not None
        ]
        assert level == ("_".join(dimensions) or "all")
        assert hits == expected[host, month][0]
        assert visitors == pytest.approx(expected[host, month][1], rel=0.04, abs=2)


def test_hits_per_user_quantiles_are_within_rank_error(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT day, list(hits)
        FROM (SELECT event_time::DATE AS day, user_id, count(*) hits FROM web_events GROUP BY ALL)
        WHERE day IS NOT NULL AND user_id IS NOT NULL
        GROUP BY day""")
    hits_by_day = dict(exact.fetchall())
    rows = rows_of(activity.user_hits_quantiles_approx(spark, folder))
    assert len(rows) == len(hits_by_day)
    for day, user_count, *estimates, max_hits in rows:
        assert (user_count, max_hits) == (len(hits_by_day[day]), max(hits_by_day[day]))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in hits_by_day[day]
            assert (
                sum(hits < estimate for hits in hits_by_day[day])
                <= (quantile + 0.002) * user_count
            )
            assert (
                sum(hits <= estimate for hits in hits_by_day[day])
                >= (quantile - 0.002) * user_count
            )


def test_heavy_hitters_are_detected_within_error_bounds(spark, folder):
    rows = rows_of(intake.heavy_hitters_approx(spark, folder))
    for column in ("user_id", "host", "url"):
        exact = connect_duckdb(folder).sql(
            f"SELECT {column}::VARCHAR, count(*) FROM web_events GROUP BY 1"
        )
        exact_counts = {
            value: count for value, count in exact.fetchall() if value is not None
        }
        total = sum(exact_counts.values())
        heavy_hitters = {
            value: counts for name, value, *counts in rows if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.005 * total
        } <= set(heavy_hitters)
        for value, (estimate, reported_total) in heavy_hitters.items():
            assert reported_total == total
            assert exact_counts[value] >= 0.0042 * total
            assert abs(estimate - exact_counts[value]) <= 0.0004 * total


def test_column_profile(spark, folder):
    connection = connect_duckdb(folder)
    rows = rows_of(intake.source_profile_approx(spark, folder))
    assert len(rows) == len(SCHEMAS["web_events"]) + len(SCHEMAS["game_details"])
    for table, column, total, null_count, distinct_count in rows:
        exact_sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(exact_total, exact_non_null, exact_distinct)] = connection.sql(
            exact_sql
        ).fetchall()
        assert (total, null_count) == (exact_total, exact_total - exact_non_null)
        assert distinct_count == pytest.approx(exact_distinct, rel=0.04)


def test_column_profile_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(3_000_000).selectExpr("id", "string(id DIV 2) AS halves")
    estimates = {
        column: distinct_count
        for column, *_, distinct_count in rows_of(profile_columns(df))
    }
    assert estimates == pytest.approx({"id": 3_000_000, "halves": 1_500_000}, rel=0.04)
