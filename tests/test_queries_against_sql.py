"""Test that every query with an SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stratafold.queries import get_all_queries, get_sql_definitions
from tests.support import assert_matches_sql

QUERIES = get_all_queries()
SQL = get_sql_definitions()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since running them serially leaves most cores idle."""

    def compare(name, folder):
        assert_matches_sql(QUERIES[name](spark, folder), SQL[name], folder)

    selected_items = [
        item for item in request.session.items if item.function is test_matches_sql
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            compare, name, request.getfixturevalue(f"{tables}_folder")
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty", "sample"])
@pytest.mark.parametrize("name", SQL)
def test_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("star_first_latest_ratio", "pts_performance", True),
        ("graph_player_max_points", "max_pts", True),
        ("not_with_team_counts", "bailed_num", True),
        ("user_activity_masks", "datelist_int", False),
        ("device_activity_masks", "datelist_int", False),
        ("player_seasons_preview", "player_name", False),
    ],
)
def test_ranked_results_are_sorted_with_nulls_first(
    spark, odd_folder, name, column, descending
):
    values = QUERIES[name](spark, odd_folder).toArrow()[column].to_pylist()
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == [None] * (len(values) - len(sorted_non_null)) + sorted_non_null
