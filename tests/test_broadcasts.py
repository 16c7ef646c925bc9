"""Tests that DataFrames whose size scales with a stored table are never broadcast."""

from stratafold import Table, TableSpec
from stratafold.queries.players import players_scd_late_restatement
from tests.support import get_physical_plan, write_sources


def test_scd_restatement_does_not_use_broadcast_join(spark, tmp_path):
    seasons = [{"player_name": name, "season": 2021, "pts": 5.0} for name in "AB"]
    corrections = [
        {"correction_id": 1, "player_name": "A", "season": 2020, "pts": 25.0}
    ]
    folder = write_sources(
        tmp_path, player_seasons=seasons, player_season_corrections=corrections
    )
    restated_df = players_scd_late_restatement(spark, folder)
    assert "Broadcast" not in get_physical_plan(restated_df)
    actual = restated_df.select(
        "player_name", "current_season", "start_season", "outcome"
    ).collect()
    assert sorted(actual) == [
        ("A", 2020, 2020, "inserted"),
        ("A", 2021, 2021, "updated"),
        ("A", 2022, 2022, "updated"),
        ("B", 2021, 2021, "untouched"),
        ("B", 2022, 2022, "untouched"),
    ]


def test_upsert_does_not_broadcast_many_keys_from_small_files(
    spark, warehouse, monkeypatch
):
    plans = []

    def capture_plan_and_rewrite(table, rows, original_rewrite=Table._rewrite):
        plans.append(get_physical_plan(rows))
        return original_rewrite(table, rows)

    monkeypatch.setattr(Table, "_rewrite", capture_plan_and_rewrite)
    table = warehouse.table(TableSpec("numbers", {"id": "bigint"}, key=("id",)))
    table.replace(spark.range(-5, 5))
    table.upsert(spark.range(600_000))
    assert ["Broadcast" in plan for plan in plans] == [False]
    assert table.read().count() == 600_005
