"""Test that hot-key handling and non-broadcast join paths do not change query results."""

from itertools import combinations
from math import comb
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, spark_partition_id

from stratafold import Sources
from stratafold.operators.dedupe import have_same_rows
from stratafold.operators.joins import Links, lookup_join
from stratafold.operators.pairs import generate_member_pairs, split_dense_groups
from stratafold.operators.skew import HotKeys
from stratafold.parallel import run_in_parallel
from stratafold.queries import get_all_queries, get_sql_definitions
from stratafold.reports import player_contacts, player_network
from stratafold.scratch import stage
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, make_df, sort_rows, rows_of, write_sources

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 1, a third are null, and the rest span 500 values."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 500 + 2 END AS key"
    return spark.range(ROW_COUNT).selectExpr("id", key_expr)


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def tiny_tasks(spark):
    """Lower the AQE skew join thresholds so that test-sized partitions are split."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_key_detection_finds_only_frequent_keys_including_null(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert rows_of(skewed.where(hot_keys.is_hot).select("key").distinct()) == [
        (1,),
        (None,),
    ]
    assert not HotKeys.find(skewed, ["id"])


@pytest.mark.usefixtures("no_broadcast", "fixed_partitions", "tiny_tasks")
def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, skewed
):
    duplicates_df = skewed.select(explode(array_repeat("key", 100)).alias("key"))
    dim_df = (
        spark.range(300).groupBy(col("id").alias("key")).agg(F.min("id").alias("value"))
    )
    joined_df = lookup_join(duplicates_df, dim_df, ["key"])
    expected_df = duplicates_df.join(dim_df, "key", "left")
    assert have_same_rows(joined_df, expected_df)
    assert (
        max_partition_size(joined_df.where("value IS NULL OR value >= 0"))
        < 100 * ROW_COUNT / 4
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", ["events_browser_dedupe", "game_facts_scd_lookup"])
def test_lookup_join_does_not_materialize_fact_table(spark, odd_folder, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    get_all_queries()[name](spark, odd_folder)
    files = [
        file
        for folder in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in folder.glob("*.parquet")
    ]
    columns = {column for file in files for column in pq.read_schema(file).names}
    assert columns and columns.isdisjoint({"user_id", "game_id"})


@pytest.mark.usefixtures("no_broadcast", "fixed_partitions")
def test_links_join_distributes_hot_key_across_partitions(spark, skewed):
    values_df = spark.range(600).selectExpr("id AS key", "-id AS value")
    with Links(stage(skewed), ["key"]) as links:
        assert rows_of(links.join(values_df)) == rows_of(skewed.join(values_df, "key"))
        assert max_partition_size(links.join(values_df)) < ROW_COUNT / 5


def test_blockwise_pairing_generates_each_pair_once(spark):
    sizes = {"single": 1, "one block": 8, "two blocks": 9, "large": 70}
    members = [
        (group, member) for group, size in sizes.items() for member in range(size)
    ]
    pairs_df = generate_member_pairs(
        make_df(spark, "team string, id int", members), ["team"], "id", block_size=8
    )
    expected = [
        (g, high, low)
        for g, n in sizes.items()
        for low, high in combinations(range(n), 2)
    ]
    assert rows_of(
        pairs_df.selectExpr("team", "a.id AS high", "b.id AS low")
    ) == sort_rows(expected)


@pytest.mark.parametrize("block_size", [2, 256])
def test_dense_groups_generate_pairs_only_for_members_shared_with_larger_group(
    spark, block_size
):
    groups = dict(
        largest=range(9), overlapping=range(6, 14), within=range(4), small=[0, 20]
    )
    rows = [(group, member) for group, members in groups.items() for member in members]
    members_df, dense_groups_df = split_dense_groups(
        make_df(spark, "team string, id int", rows), ["team"], "id", 3
    )
    dense_members = [("largest", n) for n in range(9)] + [
        ("overlapping", n) for n in range(9, 14)
    ]
    assert rows_of(dense_groups_df) == sort_rows(dense_members)
    pairs_df = generate_member_pairs(members_df, ["team"], "id", block_size)
    assert rows_of(
        pairs_df.selectExpr("team", "b.id AS low", "a.id AS high")
    ) == sort_rows(
        (team, low, high)
        for team, ids in groups.items()
        for low, high in combinations(ids, 2)
        if (team, low) not in dense_members or (team, high) not in dense_members
    )


@pytest.mark.parametrize(
    ("names", "sides"), [("ab", "XY"), ("abcdefgh", "XXY"), ("aabc", "WXYZ")]
)
def test_dense_group_counting_matches_pairwise_sql(spark, tmp_path, names, sides):
    rng = Random(names)
    games = [range(30), range(30, 52), range(45, 58)]
    games += [rng.sample(range(64), rng.randrange(2, 7)) for _ in range(40)]
    detail_rows = [
        {"game_id": game_id, "team_id": 1, "player_id": player_id}
        | {"player_name": rng.choice([None, *names * 4])}
        | {"team_abbreviation": rng.choice([None, *sides * 4])}
        for game_id, player_ids in enumerate(games)
        for player_id in player_ids
    ]
    folder = write_sources(tmp_path, game_details=detail_rows)
    reports = {
        "player_network_summary": player_contacts.summary,
        "teammate_triangles": player_network.teammate_triangles,
    }

    def check_report(name):
        result_df = reports[name](
            Sources(spark, folder).read("game_details"), crowd_size=3
        )
        assert_matches_sql(result_df, get_sql_definitions()[name], folder)

    run_in_parallel(spark, check_report, list(reports))


def test_network_reports_scale_to_game_with_billions_of_pairs(spark):
    team_size = 40_000
    details_df = spark.range(2 * team_size).selectExpr(
        "1 AS game_id",
        "string(id % 2) team_abbreviation",
        "id player_id",
        "string(id) player_name",
    )
    summary_df = (
        player_contacts.summary(details_df).where("player_id > 1").drop("player_id")
    )
    assert rows_of(summary_df.distinct()) == [
        (team_size - 1, team_size, 0, 0, 1),
        (team_size - 1, team_size, 0, 1, 0),
    ]
    triangles_df = player_network.teammate_triangles(details_df).drop("player_id")
    assert rows_of(triangles_df.distinct()) == [
        (team_size - 1, (team_size - 1) * (team_size - 2) // 2, 1.0)
    ]


def test_network_reports_scale_to_large_games_with_shared_players(spark):
    # Players 0 to 3 are in both games; 40,000 others are in the first and 30,000 in the second.
    details_df = spark.range(70_004).selectExpr(
        "explode(if(id < 4, array(1, 2), array(if(id < 40004, 1, 2)))) AS game_id",
        *("string(id % 2) team_abbreviation", "id player_id", "string(id) player_name"),
    )
    summary_df = (
        player_contacts.summary(details_df).groupBy("teammates", "opponents").count()
    )
    expected = [(15_001, 15_002, 30_000), (20_001, 20_002, 40_000), (35_001, 35_002, 4)]
    assert rows_of(summary_df) == expected
    game1_count = comb(20_001, 2)
    game2_count = comb(15_001, 2)
    triangles_df = (
        player_network.teammate_triangles(details_df)
        .select("degree", "triangles")
        .distinct()
    )
    assert rows_of(triangles_df) == [
        (15_001, game2_count),
        (20_001, game1_count),
        (35_001, game1_count + game2_count),
    ]


def compare_all(spark, query_names, folder):
    def check_query(name):
        assert_matches_sql(
            get_all_queries()[name](spark, folder), get_sql_definitions()[name], folder
        )

    run_in_parallel(spark, check_query, query_names)


def test_streaks_and_stints_span_range_boundaries_for_hot_keys(spark, tmp_path):
    tables = generate_edge_case_tables()
    games = [(game["game_date_est"], game["game_id"]) for game in tables["games"]]
    dated_games = sorted(game for game in games if game[0] is not None)
    tables["game_details"] = tables["game_details"][:20] + [
        {
            "game_id": game_id,
            "team_id": n // stint_length % 2,
            "player_id": -stint_length,
            "pts": 10 + n % stint_length,
        }
        for stint_length in (1, 4, 100)
        for n, (_, game_id) in enumerate(dated_games, start=1)
    ]
    folder = write_sources(tmp_path, **tables)
    compare_all(spark, ["player_scoring_form", "player_team_stints"], folder)
