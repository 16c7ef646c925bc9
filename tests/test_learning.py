"""Test that the models outperform simple baselines on held-out data without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, collect_set, expr

from stratafold import Sources
from stratafold.learning import churn, embeddings, forecast, points, winners
from stratafold.parallel import run_in_parallel
from stratafold.queries import predictions
from stratafold.reports.audience import get_user_active_days
from tests.support import assert_same_rows, connect_duckdb, sort_rows, rows_of

_HITS_SQL = (
    "(SELECT *, event_time::DATE AS day FROM web_events WHERE user_id IS NOT NULL)"
)

# Reference SQL for each model's leading output columns, which depend only on the source data.
KNOWN_COLUMNS = {
    predictions.user_churn_prediction: f"""
        SELECT user_id, NOT bool_or(day BETWEEN '2023-01-18' AND '2023-01-31') FROM {_HITS_SQL}
        GROUP BY 1 HAVING bool_or(day BETWEEN '2023-01-04' AND '2023-01-17')""",
    predictions.user_activity_segments: f"""
        SELECT user_id, count(DISTINCT day) FROM {_HITS_SQL}
        WHERE day BETWEEN '2023-01-01' AND '2023-01-31' GROUP BY 1""",
    predictions.host_traffic_forecast: f"""
        SELECT host, DATE '2023-01-25' + n::INTEGER AS date, count(*) FILTER (day = date)
        FROM {_HITS_SQL}, range(7) t(n)
        WHERE host IS NOT NULL GROUP BY 1, 2 HAVING min(day) <= '2023-01-24'""",
    predictions.player_points_prediction: """
        SELECT player_name, a.pts, b.pts
        FROM player_seasons a JOIN player_seasons b USING (player_name)
        WHERE a.season = 2021 AND b.season = 2022 AND a.pts + b.pts IS NOT NULL""",
    predictions.game_winner_prediction: """
        SELECT game_id, home_team_wins = 1 FROM games
        WHERE season = 2022 AND home_team_wins IN (0, 1) AND game_date_est IS NOT NULL
            AND home_team_id IS NOT NULL AND visitor_team_id IS NOT NULL""",
    predictions.graph_vertex_embeddings: """
        SELECT DISTINCT id::VARCHAR, regexp_extract(name, 'player|game|team')
        FROM (UNPIVOT (FROM game_details UNION ALL BY NAME FROM games UNION ALL BY NAME FROM teams)
              ON COLUMNS('(player|game|team)_id$') INTO NAME name VALUE id)""",
}


def columns_to_numpy(df, *columns):
    table = df.toArrow()
    return [np.array(table[column].to_pylist()) for column in columns]


def area_under_curve(scores, labels):
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_all_entities_get_predictions_with_little_or_no_training_data(
    spark, request, tables
):
    folder = request.getfixturevalue(f"{tables}_folder")

    def check_predictions(query):
        expected = connect_duckdb(folder).sql(KNOWN_COLUMNS[query])
        rows = rows_of(query(spark, folder))
        assert sort_rows(row[: len(expected.columns)] for row in rows) == sort_rows(
            expected.fetchall()
        )
        assert all(np.isfinite(row[-1]) for row in rows)

    run_in_parallel(spark, check_predictions, list(KNOWN_COLUMNS))


def test_churn_model_beats_recency_baseline_without_leakage(spark, sample_folder):
    result = predictions.user_churn_prediction(spark, sample_folder)
    user_ids, churned, churn_prob = columns_to_numpy(result, *result.columns)
    days_inactive = connect_duckdb(sample_folder).sql(f"""
        SELECT user_id, DATE '2023-01-17' - max(day) FROM {_HITS_SQL}
        WHERE day <= '2023-01-17' GROUP BY 1""")
    recency = np.array(list(map(dict(days_inactive.fetchall()).get, user_ids)))
    assert (
        area_under_curve(churn_prob, churned)
        > area_under_curve(recency, churned) + 0.03
    )
    assert np.mean((churn_prob - churned) ** 2) < 0.8 * churned.var()

    cutoff = date(2023, 1, 17)
    past_days = get_user_active_days(
        Sources(spark, sample_folder).read("web_events")
    ).where(col("day") <= cutoff)
    truncated_result = churn.predict_churn(past_days, cutoff)
    assert_same_rows(
        rows_of(truncated_result.drop("churned")), rows_of(result.drop("churned")), 1e-6
    )


@pytest.mark.parametrize("start", ["2023-01-01", "2023-01-04"])
def test_churn_model_beats_baseline_with_incomplete_training_windows(
    spark, sample_folder, start
):
    active_days = get_user_active_days(
        Sources(spark, sample_folder).read("web_events")
    ).where(f"day >= '{start}'")
    days_inactive = expr("min(datediff('2023-01-17', day)) AS idle")
    recency = (
        active_days.where("day <= '2023-01-17'").groupBy("user_id").agg(days_inactive)
    )
    result = churn.predict_churn(active_days, date(2023, 1, 17)).join(
        recency, "user_id"
    )
    churned, churn_prob, days_inactive = columns_to_numpy(result, *result.columns[1:])
    assert (
        area_under_curve(churn_prob, churned)
        > area_under_curve(days_inactive, churned) + 0.02
    )
    assert np.mean((churn_prob - churned) ** 2) < 0.85 * churned.var()


def test_segments_are_compact_and_ordered_by_activity(spark, sample_folder):
    result = predictions.user_activity_segments(spark, sample_folder)
    user_ids, segments = columns_to_numpy(result, "user_id", "segment")
    active_days = connect_duckdb(sample_folder).sql(f"""
        SELECT user_id, list(day - DATE '2023-01-01') FROM {_HITS_SQL}
        WHERE day IS NOT NULL GROUP BY 1""")
    days_by_user = dict(active_days.fetchall())
    features = np.array(
        [np.isin(np.arange(31), days_by_user[user]) for user in user_ids], dtype=float
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert (
        squared_distances[np.arange(len(user_ids)), segments].sum()
        < 0.75 * total_sum_of_squares
    )
    assert np.mean(squared_distances.argmin(axis=1) == segments) > 0.95
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_forecast_beats_previous_week_baseline_without_leakage(spark, large_folder):
    result = predictions.host_traffic_forecast(spark, large_folder)
    counts = connect_duckdb(large_folder).sql(
        f"SELECT (host, day + 7), count(*) FROM {_HITS_SQL} GROUP BY 1"
    )
    prev_week_hits = dict(counts.fetchall())
    rows = rows_of(result)
    baseline_error = sum(
        abs(prev_week_hits.get((host, day), 0) - hits) for host, day, hits, _ in rows
    )
    assert (
        sum(abs(predicted - hits) for *_, hits, predicted in rows)
        < 0.87 * baseline_error
    )

    past_events = (
        Sources(spark, large_folder)
        .read("web_events")
        .where("event_time < '2023-01-25'")
    )
    truncated_result = forecast.forecast_hits(past_events, date(2023, 1, 24))
    assert_same_rows(
        rows_of(truncated_result.drop("actual_hits")),
        rows_of(result.drop("actual_hits")),
        1e-6,
    )


@pytest.mark.parametrize("start", ["2023-01-01", "2023-01-04"])
def test_forecast_beats_baseline_with_under_four_weeks_of_history(
    spark, large_folder, start
):
    events = (
        Sources(spark, large_folder)
        .read("web_events")
        .where(f"event_time >= '{start}'")
    )
    rows = rows_of(forecast.forecast_hits(events, date(2023, 1, 24)))
    counts = connect_duckdb(large_folder).sql(
        f"SELECT (host, day + 7), count(*) FROM {_HITS_SQL} GROUP BY 1"
    )
    prev_week_hits = dict(counts.fetchall())
    baseline_error = sum(
        abs(prev_week_hits.get((host, day), 0) - hits) for host, day, hits, _ in rows
    )
    assert (
        sum(abs(predicted - hits) for *_, hits, predicted in rows)
        < 0.92 * baseline_error
    )


def test_points_model_beats_previous_season_baseline_without_leakage(
    spark, sample_folder
):
    result = predictions.player_points_prediction(spark, sample_folder)
    previous, actual, predicted = columns_to_numpy(result, *result.columns[1:])
    assert np.linalg.norm(predicted - actual) < 0.93 * np.linalg.norm(previous - actual)

    seasons = Sources(spark, sample_folder).read("player_seasons")
    perturbed_seasons = seasons.withColumn(
        "pts", expr("if(season < 2022, pts, float(50 - pts))")
    )
    perturbed_result = points.predict_points(perturbed_seasons, 2022)
    assert_same_rows(
        rows_of(perturbed_result.drop("actual_pts")),
        rows_of(result.drop("actual_pts")),
        1e-6,
    )


def test_points_model_is_robust_to_non_finite_values(spark, sample_folder):
    seasons = Sources(spark, sample_folder).read("player_seasons")
    non_finite_expr = "float(decode(pmod(hash(player_name, season), 50), 0, 'NaN', 1, 'Infinity', pts))"
    result = points.predict_points(
        seasons.withColumn("pts", expr(non_finite_expr)), 2022
    )
    previous, actual, predicted = columns_to_numpy(result, *result.columns[1:])
    assert np.isfinite(predicted).all()
    is_finite = np.isfinite(previous + actual)
    assert np.linalg.norm((predicted - actual)[is_finite]) < np.linalg.norm(
        (previous - actual)[is_finite]
    )


def test_points_model_is_robust_to_finite_outliers(spark, sample_folder):
    seasons = Sources(spark, sample_folder).read("player_seasons")
    outlier_expr = "if(season < 2021 AND pmod(hash(player_name, season), 100) = 0, float(9999), pts)"
    result = points.predict_points(seasons.withColumn("pts", expr(outlier_expr)), 2022)
    previous, actual, predicted = columns_to_numpy(result, *result.columns[1:])
    assert np.linalg.norm(predicted - actual) < 0.93 * np.linalg.norm(previous - actual)


def test_win_probabilities_vary_by_game_with_short_history(spark, tiny_folder):
    result = predictions.game_winner_prediction(spark, tiny_folder)
    [win_prob] = columns_to_numpy(result, "home_win_probability")
    assert len(set(win_prob)) > len(win_prob) / 2


def test_winner_model_beats_home_advantage_baseline_without_leakage(
    spark, large_folder
):
    games = Sources(spark, large_folder).read("games")
    result = predictions.game_winner_prediction(spark, large_folder)
    home_won, win_prob = columns_to_numpy(result, "home_won", "home_win_probability")
    base_rate = games.where("season < 2022").agg(avg("home_team_wins")).first()[0]
    log_losses = [
        -np.log(np.where(home_won, p, 1 - p)).mean() for p in (win_prob, base_rate)
    ]
    assert log_losses[0] < log_losses[1] - 0.005

    flipped_label = expr(
        "if(game_date_est < '2022-12-15', home_team_wins, 1 - home_team_wins)"
    )
    perturbed_result = winners.predict_winners(
        games.withColumn("home_team_wins", flipped_label), 2022
    )
    early_games = games.where("game_date_est <= '2022-12-15'")
    early_results = (
        df.join(early_games, "game_id", "left_semi").drop("home_won")
        for df in (perturbed_result, result)
    )
    assert_same_rows(*map(rows_of, early_results), 1e-6)


def test_embeddings_predict_held_out_player_game_edges(spark, sample_folder):
    sources = Sources(spark, sample_folder)
    details, games, teams = map(sources.read, ("game_details", "games", "teams"))
    is_held_out = expr("pmod(xxhash64(game_id, player_id), 10) = 0")
    result = embeddings.embed_vertices(details.where(~is_held_out), games, teams)
    vectors = {
        (kind, int(key)): np.array(vector)
        for key, kind, _, vector, *_ in rows_of(result)
    }
    assert np.allclose(
        [np.linalg.norm(vector) for vector in vectors.values()], 1, atol=1e-5
    )

    game_vectors = np.array(
        [vector for (kind, _), vector in vectors.items() if kind == "game"]
    )
    percentile_ranks = [
        np.mean((vectors["game", game] - game_vectors) @ vectors["player", player] > 0)
        for player, game in rows_of(
            details.where(is_held_out).select("player_id", "game_id")
        )
        if ("player", player) in vectors and ("game", game) in vectors
    ]
    assert np.mean(percentile_ranks) > 0.85

    player_teams = details.groupBy("player_id").agg(collect_set("team_id"))
    teams_by_player = {
        str(player): set(team_ids) for player, team_ids in player_teams.collect()
    }
    player = min(teams_by_player)
    neighbours = embeddings.find_most_similar(
        result, player, "player", count=5
    ).collect()
    assert [
        bool(teams_by_player[row.identifier] & teams_by_player[player])
        for row in neighbours
    ] == [True] * 5
