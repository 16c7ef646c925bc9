WITH lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
facts AS (
    SELECT * FROM lines JOIN games USING (game_id)
),
leagues AS (
    SELECT team_id, max(league_id) AS league_id FROM teams GROUP BY team_id
)
SELECT league_id, season,
    (row_number() OVER (
        PARTITION BY league_id, season ORDER BY sum(pts) DESC, player_id))::INTEGER AS place,
    player_id, sum(pts)::BIGINT AS total_pts, count(*) AS num_games, avg(pts) AS pts_per_game
FROM facts JOIN leagues USING (team_id)
WHERE league_id IS NOT NULL AND season IS NOT NULL AND pts IS NOT NULL
GROUP BY league_id, season, player_id
QUALIFY place <= 10
