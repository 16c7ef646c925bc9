"""Test queries against small hand-computed examples and check invariants on the sample tables."""

from datetime import date, datetime

import pytest

from stratafold.queries import activity, actors, games
from stratafold.reports import audience
from tests.support import make_source_df, rows_of, write_sources

GAME_COLUMNS = (
    "game_id",
    "season",
    "home_team_id",
    "visitor_team_id",
    "pts_home",
    "pts_away",
)
BOX_SCORE_COLUMNS = (
    "game_id",
    "team_id",
    "player_id",
    "pts",
    "reb",
    "min_played",
    "comment_text",
)
CREDIT_COLUMNS = ("actor", "film_year", "filmid", "rating", "votes")


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns, row, strict=True)) for row in rows]


def day(day_of_month):
    return date(2023, 1, day_of_month)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    visits = [(1, 1), (1, 1), (1, 2), (2, 2), (1, 5), (3, 5), (2, 9), (None, 3)]
    return write_sources(
        tmp_path_factory.mktemp("worked"),
        games=rows_to_dicts(
            (*GAME_COLUMNS, "home_team_wins"),
            (1, 2021, 10, 20, 12, 7, 1),
            (2, 2021, 20, 10, 9, 4, 1),
            (3, 2021, 30, 10, None, 5, 0),
            (4, 2022, 10, 20, 3, 2, None),
        ),
        teams=rows_to_dicts(
            ("team_id", "league_id"), (10, 1), (10, None), (20, 1), (30, 1)
        ),
        game_details=rows_to_dicts(
            BOX_SCORE_COLUMNS,
            (1, 10, 100, 10, 1, "34:30", None),
            (1, 10, 100, 12, 1, "34:30", None),
            (1, 10, 101, None, None, None, "DNP - rest"),
            (1, 20, 200, 7, 2, "20", "dnp"),
            (2, 10, 100, 5, 3, "7.000000:06", ""),
            (2, 20, 200, 9, None, "1:2:3", "NWT, DND"),
            (4, 10, 100, 3, 0, "0:45", None),
            (9, 10, 100, 50, 0, "1", None),
        ),
        actor_films=rows_to_dicts(
            CREDIT_COLUMNS,
            ("a", 2000, "x", 8, 30),
            ("a", 2000, "y", 4, 10),
            ("a", 2001, "w", 8, None),
            ("a", 2005, None, 9, 0),
            ("a", None, "z", 10, 99),
            ("b", 2003, "x", None, 5),
        ),
        web_events=[
            {"user_id": user_id, "event_time": datetime(2023, 1, n)}
            for user_id, n in visits
        ],
    )


def test_game_facts_derive_minutes_and_flags(spark, folder):
    flags = (
        "dim_is_playing_at_home",
        "dim_did_not_play",
        "dim_did_not_dress",
        "dim_not_with_team",
    )
    measures = ("m_pts", "m_minutes", "m_minutes_literal")
    facts_df = games.game_facts_load(spark, folder)
    assert rows_of(
        facts_df.select("dim_game_id", "dim_player_id", *flags, *measures)
    ) == [
        (1, 100, True, False, False, False, 12, 34.5, 64),
        (1, 101, True, True, False, False, None, None, None),
        (1, 200, False, False, False, False, 7, 20, 20),
        (2, 100, False, False, False, False, 5, 7.1, 13),
        (2, 200, True, False, True, True, 9, None, None),
        (4, 100, True, False, False, False, 3, 0.75, 45),
    ]


def test_rollup_aggregates_each_level(spark, folder):
    assert rows_of(games.game_facts_rollup(spark, folder).drop("total_ast")) == [
        ("player_season", 100, None, 2021, 2, 1, 17, 4),
        ("player_season", 100, None, 2022, 1, 0, 3, 0),
        ("player_season", 101, None, 2021, 1, 1, None, None),
        ("player_season", 200, None, 2021, 2, 1, 16, 2),
        ("player_team", 100, 10, None, 3, 1, 20, 4),
        ("player_team", 101, 10, None, 1, 1, None, None),
        ("player_team", 200, 20, None, 2, 1, 16, 2),
        ("team", None, 10, None, 3, 1, 20, 4),
        ("team", None, 20, None, 2, 1, 16, 2),
    ]


def test_reconciliation_reports_each_status(spark, folder):
    assert rows_of(games.box_score_reconciliation(spark, folder)) == [
        (1, 12, 7, 12, 7, "ok"),
        (2, 9, 4, 9, 5, "mismatch"),
        (3, None, 5, None, None, "no_box_score"),
        (4, 3, 2, 3, None, "incomplete"),
        (9, None, None, None, None, "unknown_game"),
    ]


def test_standings_rank_by_win_percentage(spark, folder):
    assert rows_of(games.team_season_standings(spark, folder)) == [
        (2021, 1, 10, 2, 1, 1, 2 / 3, 0, 1),
        (2021, 1, 20, 1, 1, 1, 1 / 2, 0, 2),
        (2021, 1, 30, 0, 1, 0, 0, 0, 3),
    ]


def test_career_summary_reports_gap_weighted_rating_and_best_film(spark, folder):
    assert rows_of(actors.actor_career_summary(spark, folder)) == [
        ("a", 2000, 2005, 3, 3, 3, 7, "x"),
        ("b", 2003, 2003, 1, 0, 1, None, None),
    ]


def test_rolling_daily_weekly_and_monthly_active_users(spark, folder):
    dau, wau, mau = (
        [*map(int, counts)] for counts in ("120020001", "122233333", "122233333")
    )
    expected = [(day(n + 1), dau[n], wau[n], mau[n], dau[n] / mau[n]) for n in range(9)]
    assert rows_of(activity.active_users_rolling(spark, folder)) == expected


def test_growth_accounting_tracks_daily_user_states(spark, folder):
    # Each string holds one day's counts of new, retained, resurrected, churned and stale users.
    daily_counts = (
        "10000",
        "11000",
        "00020",
        "00002",
        "10101",
        "00021",
        "00003",
        "00003",
        "00102",
    )
    expected = [
        (day(day_of_month), *map(int, counts))
        for day_of_month, counts in enumerate(daily_counts, 1)
    ]
    assert rows_of(activity.user_growth_accounting(spark, folder)) == expected


def test_growth_accounting_returns_one_row_per_day_with_outlier_date(spark):
    times = [datetime(2023, month, n) for month in range(1, 13) for n in range(1, 29)]
    hits = [{"user_id": 1, "event_time": time} for time in (*times, datetime.max)]
    report_df = audience.growth_accounting(make_source_df(spark, "web_events", hits))
    total_users_expr = " + ".join(report_df.columns[1:])
    day_count = (date.max - day(1)).days + 1
    assert rows_of(report_df.selectExpr("count(*)", f"sum({total_users_expr})")) == [
        (day_count, day_count)
    ]


def test_aggregate_invariants_hold_on_sample_tables(spark, tiny_folder):
    points_df = (
        games.game_facts_rollup(spark, tiny_folder).groupBy("level").sum("total_pts")
    )
    assert len({total for _, total in rows_of(points_df)}) == 1
    standings_df = games.team_season_standings(spark, tiny_folder)
    assert rows_of(
        standings_df.selectExpr("sum(wins - losses)", "sum(point_margin)")
    ) == [(0, 0)]
    active_users_df = activity.active_users_rolling(spark, tiny_folder)
    assert active_users_df.where("dau > wau OR wau > mau").isEmpty()
