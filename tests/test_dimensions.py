"""Test that incremental loads of dimensions and their SCD histories match a full rebuild."""

from datetime import date

import pytest

from stratafold import RejectedBatch, Sources
from stratafold.models import actors, players
from stratafold.operators.scd import Type2History
from stratafold.tables import ChangedPeriod, MissingPeriod
from tests.support import make_df, make_source_df, rows_of


def make_seasons_df(spark, *rows):
    records = [dict(zip(("player_name", "season", "pts"), row)) for row in rows]
    return make_source_df(spark, "player_seasons", records)


def test_inactive_player_keeps_scoring_class(spark):
    seasons = make_seasons_df(
        spark, ("a", 2000, 0), ("a", 2001, 21), ("a", 2004, 20), ("b", 2004, 15)
    )
    states = players.states(players.snapshots(seasons, 2000, 2004))
    assert rows_of(players.PLAYERS_SCD.runs(states, 2004)) == [
        ("a", "bad", True, 2000, 2000, 2004),
        ("a", "good", True, 2004, 2004, 2004),
        ("a", "star", False, 2002, 2003, 2004),
        ("a", "star", True, 2001, 2001, 2004),
        ("b", "average", True, 2004, 2004, 2004),
    ]


def test_incremental_season_loads_into_empty_tables_match_rebuild(
    spark, warehouse, odd_folder
):
    seasons = Sources(spark, odd_folder).read("player_seasons").where("season >= 2020")
    for season in (2020, 2021, 2022, 2022):
        dimension = players.load_season(warehouse, seasons, season)
        history = players.PLAYERS_SCD.load(
            warehouse, players.states(dimension.read()), season
        )
    states = players.states(players.snapshots(seasons, 2020, 2022))
    for season in (2021, 2022):
        assert rows_of(dimension.read([season])) == rows_of(
            players.snapshot_after_loads(seasons, season)
        )
        assert rows_of(history.read([season])) == rows_of(
            players.PLAYERS_SCD.runs(states, season)
        )


def test_incremental_year_loads_into_empty_table_match_rebuild(
    spark, warehouse, odd_folder
):
    credits = Sources(spark, odd_folder).read("actor_films").where("film_year >= 2019")
    for year in (2019, 2019, 2020, 2021):
        dimension = actors.load_year(warehouse, credits, year)
    assert dimension.partitions == {"2019", "2020", "2021"}
    assert rows_of(dimension.read([2021])) == rows_of(
        actors.build_snapshot_as_of(credits, 2021)
    )


def test_load_rejects_missing_season_and_duplicate_player(spark, warehouse):
    seasons = make_seasons_df(spark, ("a", 2000, 1), ("a", 2001, 2), ("a", 2001, 3))
    players.load_season(warehouse, seasons, 2000)
    with pytest.raises(MissingPeriod):
        players.load_season(warehouse, seasons, 2002)
    with pytest.raises(RejectedBatch, match="repeated key"):
        players.load_season(warehouse, seasons, 2001)
    assert warehouse.table(players.PLAYERS).partitions == {"2000"}


def test_reloading_seeded_season_preserves_earlier_seasons(spark, warehouse):
    seasons = make_seasons_df(spark, ("a", 2000, 1), ("b", 2001, 2))
    seeded_rows = rows_of(players.seed(warehouse, seasons, 2001).read())
    assert rows_of(players.load_season(warehouse, seasons, 2001).read()) == seeded_rows
    with pytest.raises(ChangedPeriod):
        players.load_season(
            warehouse, seasons.union(make_seasons_df(spark, ("c", 2001, 3))), 2001
        )


def test_changed_season_is_overwritten_unless_later_seasons_depend_on_it(
    spark, warehouse
):
    players.load_season(warehouse, make_seasons_df(spark, ("a", 2000, 1)), 2000)
    seasons = make_seasons_df(spark, ("a", 2000, 1), ("b", 2000, 2))
    for season in (2000, 2001, 2002):
        table = players.load_season(warehouse, seasons, season)
    assert rows_of(table.read()) == rows_of(players.snapshots(seasons, 2000, 2002))
    with pytest.raises(ChangedPeriod):
        players.load_season(warehouse, make_seasons_df(spark, ("c", 2001, 3)), 2001)
    assert warehouse.table(players.PLAYERS).version == table.version


def test_extending_history_handles_null_states_and_missing_entities(spark):
    history = Type2History(["id"], ["state"], "since", "until")
    # One character per period: a letter is a state, a dot is a null state, and a space is no row.
    timelines = dict(
        same="aaa", null="a..", back="..a", gone="aa ", gap="a a", new="  a"
    )
    rows = [
        (entity, period, None if state == "." else state)
        for entity, timeline in timelines.items()
        for period, state in enumerate(timeline)
        if state != " "
    ]
    states = make_df(spark, "id string, period int, state string", rows)
    previous_history = history.build(states.where("period < 2"), "period")
    extended_rows = rows_of(
        history.extend(previous_history, states.where("period = 2"), 2)
    )
    assert extended_rows == rows_of(history.build(states, "period").drop("version"))
    assert {("null", None, 1, 2), ("gone", "a", 0, 1), ("gap", "a", 2, 2)} < set(
        extended_rows
    )


def test_late_credit_merges_scd_intervals_and_restatement_is_idempotent(
    spark, warehouse
):
    rows = [
        {"actor": "a", "film_year": 2000, "rating": 9},
        {"actor": "a", "film_year": 2001, "rating": 9, "received_on": date(2005, 1, 1)},
        {"actor": "a", "film_year": 2002, "rating": 9},
        {"actor": "b", "film_year": 2002, "rating": 8},
    ]
    credits = make_source_df(spark, "actor_films", rows)
    on_time_snapshots = actors.snapshots(
        credits.where(f"NOT {actors.IS_LATE}"), 2000, 2002
    )
    actors.ACTORS_SCD.backfill(warehouse, on_time_snapshots, 2002)
    assert actors.restate_history(warehouse, credits, 2000, 2002).count() == 4
    assert actors.restate_history(warehouse, credits, 2000, 2002).count() == 0
    assert rows_of(warehouse.table(actors.ACTORS_SCD.spec).read()) == [
        ("a", "star", True, 2000, 2002, 2002),
        ("b", "good", True, 2002, 2002, 2002),
    ]
