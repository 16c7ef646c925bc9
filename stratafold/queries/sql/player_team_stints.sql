WITH appearances AS (
    SELECT player_id, game_id, game_date_est AS day, max(team_id) AS team_id
    FROM game_details JOIN games USING (game_id)
    WHERE game_date_est IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY day, game_id)
        - row_number() OVER (PARTITION BY player_id, team_id ORDER BY day, game_id) AS island
    FROM appearances
)
SELECT player_id,
    (row_number() OVER (PARTITION BY player_id ORDER BY min((day, game_id))))::INTEGER AS stint,
    team_id, min(day) AS start_date, max(day) AS end_date, count(*) AS num_games,
    stint = count(*) OVER (PARTITION BY player_id) AS is_latest
FROM islands
GROUP BY player_id, team_id, island
