"""Test that corrections, incremental loads and purges produce the same tables as a full rebuild."""

from datetime import date

from stratafold import Sources, Warehouse
from stratafold.cli import main
from stratafold.models import actors, credits, game_facts, graph, metrics, players
from stratafold.models.corrections import apply_corrections
from stratafold.plans.catch_up import catch_up, get_web_models
from stratafold.plans.new_games import append_games
from stratafold.plans.rebuild import Periods, reset_model
from tests.support import make_source_df, rows_of, stopped_before_publishing

GAME_MODELS = (game_facts.GAME_FACTS, graph.VERTICES, graph.EDGES)


def test_late_credit_updates_all_snapshots_and_persists_after_next_load(
    spark, warehouse
):
    rows = [
        ("a", 2000, 9, None),
        ("a", 2001, 7, 2002),
        ("b", 2000, 9, 2002),
        ("a", 2003, 5, None),
    ]
    all_credits = make_source_df(
        spark,
        "actor_films",
        [
            {"actor": actor, "film_year": year, "film": str(year), "rating": rating}
            | {"received_on": received_year and date(received_year, 6, 1)}
            for actor, year, rating, received_year in rows
        ],
    )

    def load_year(credits_df, year):
        actors.ACTORS_SCD.load(
            warehouse, actors.load_year(warehouse, credits_df, year).read(), year
        )

    on_time_credits = all_credits.where(f"NOT {actors.IS_LATE}")
    snapshots = actors.backfill(warehouse, on_time_credits, 2000, 2001).read()
    actors.ACTORS_SCD.backfill(warehouse, snapshots, 2001)
    load_year(on_time_credits, 2002)
    actors.restate_history(warehouse, all_credits, 2000, 2001)
    load_year(all_credits, 2003)

    rebuilt = actors.snapshots(all_credits, 2000, 2003)
    assert rows_of(warehouse.table(actors.ACTORS).read()) == rows_of(rebuilt)
    for year in (2001, 2002, 2003):
        stored = warehouse.table(actors.ACTORS_SCD.spec).read([year])
        assert rows_of(stored) == rows_of(actors.ACTORS_SCD.runs(rebuilt, year))


def test_out_of_order_corrections_match_rebuild_after_interruption(spark, warehouse):
    def make_row(name, year, pts, **extra_fields):
        return {"player_name": name, "season": year, "pts": pts, **extra_fields}

    original = [
        make_row("a", 2000, 21),
        make_row("a", 2001, 5),
        make_row("a", 2002, 21),
    ]
    original.append(make_row("untouched", 2001, 11))
    latest_correction = make_row(
        "a", 2001, 22, correction_id=1, received_on=date(2003, 2, 1)
    )
    older_corrections = [
        make_row("a", 2001, 0, correction_id=2),
        make_row("b", 2002, 1, correction_id=3),
    ]
    older_corrections.append(make_row(None, 2001, 9, correction_id=4))

    seasons = make_source_df(spark, "player_seasons", original)
    snapshots = players.backfill(warehouse, seasons, 2000, 2001).read()
    players.PLAYERS_SCD.backfill(warehouse, players.states(snapshots), 2001)
    snapshots = players.load_season(warehouse, seasons, 2002).read()
    players.PLAYERS_SCD.load(warehouse, players.states(snapshots), 2002)

    def apply_batch(rows):
        apply_corrections(
            warehouse, seasons, make_source_df(spark, "player_season_corrections", rows)
        )

    with stopped_before_publishing(players.PLAYERS_SCD.spec.name, 3):
        apply_batch([latest_correction])
    apply_batch([latest_correction])
    apply_batch(older_corrections)

    corrected = make_source_df(
        spark,
        "player_seasons",
        [original[0], latest_correction, *original[2:], older_corrections[1]],
    )
    rebuilt = players.snapshots(corrected, 2000, 2002)
    assert rows_of(warehouse.table(players.PLAYERS).read()) == rows_of(rebuilt)
    for year in (2001, 2002):
        stored = warehouse.table(players.PLAYERS_SCD.spec).read([year])
        assert rows_of(stored) == rows_of(
            players.PLAYERS_SCD.runs(players.states(rebuilt), year)
        )


def test_game_batches_match_full_load_after_interruption(
    spark, warehouse, odd_folder, tmp_path
):
    games, details, teams = map(
        Sources(spark, odd_folder).read, ("games", "game_details", "teams")
    )
    batch_filter = "game_id % 2 = 0"
    append_games(
        warehouse.path,
        games.where(batch_filter),
        details.where(batch_filter),
        teams.where("city > 'a'"),
    )
    with stopped_before_publishing(graph.EDGES.name, 4):
        append_games(warehouse.path, games, details, teams)
    append_games(warehouse.path, games, details, teams)
    versions = [warehouse.table(spec).version for spec in GAME_MODELS]
    main(
        [
            "add-games",
            "--with-teams",
            "--sources",
            odd_folder,
            "--warehouse",
            warehouse.path,
        ]
    )
    assert [warehouse.table(spec).version for spec in GAME_MODELS] == versions

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "whole"))
    for spec in GAME_MODELS:
        reset_model(spark, odd_folder, rebuilt_warehouse.path, spec.name, Periods())
        assert rows_of(warehouse.table(spec).read()) == rows_of(
            rebuilt_warehouse.table(spec).read()
        )


def test_successive_purges_match_rebuild_without_purged_users(
    spark, warehouse, odd_folder
):
    events, devices = map(Sources(spark, odd_folder).read, ("web_events", "devices"))
    seed_date = date(2023, 1, 30)
    load_date = date(2023, 1, 31)
    catch_up(warehouse, events, devices, load_date, load_date)
    path_args = ["--sources", odd_folder, "--warehouse", warehouse.path]
    with stopped_before_publishing(metrics.HOST_ARRAYS.spec.name, 3):
        main(["purge-users", "5", *path_args])
    for user_id in ("5", "1"):
        main(["purge-users", user_id, *path_args])

    remaining_events = events.where("user_id IS NULL OR user_id NOT IN (1, 5)")
    for model in get_web_models(devices):
        if isinstance(model, metrics.ArrayModel):
            expected = model.spec.conform(model.rows(remaining_events, load_date))
        else:
            expected = model.snapshots(remaining_events, seed_date, load_date)
        assert rows_of(warehouse.table(model.spec).read()) == rows_of(expected)
    main(["reset", "array_metrics", *path_args])
    assert (
        warehouse.table(metrics.USER_ARRAYS.spec)
        .read()
        .where("user_id IN (1, 5)")
        .isEmpty()
    )


def test_credits_without_film_id_are_quarantined_once(spark, warehouse):
    rows = [{"actor": "a", "filmid": "f"}, {"actor": "b"}, {"actor": "b"}]
    for _ in range(2):
        table = credits.upsert_credits(
            warehouse, make_source_df(spark, "actor_films", rows)
        )
    assert rows_of(table.read().select("actor")) == [("a",)]
    assert (
        rows_of(warehouse.table(credits.REJECTED_CREDITS).read().select("actor"))
        == [("b",)] * 2
    )
