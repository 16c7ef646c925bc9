SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
    team_id::VARCHAR AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
    count(DISTINCT game_id) AS num_games,
    min(game_date_est) AS first_date, max(game_date_est) AS last_date
FROM game_details LEFT JOIN games USING (game_id)
GROUP BY player_id, team_id
