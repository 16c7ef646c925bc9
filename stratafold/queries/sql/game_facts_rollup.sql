WITH lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
facts AS (
    SELECT * FROM lines JOIN games USING (game_id)
)
SELECT
    CASE grouping(player_id, team_id, season)
        WHEN 1 THEN 'player_team' WHEN 2 THEN 'player_season' ELSE 'team' END AS level,
    player_id, team_id, season, count(DISTINCT game_id) AS num_games,
    count(DISTINCT game_id) FILTER (team_id = home_team_id AND home_team_wins = 1
        OR team_id = visitor_team_id AND home_team_wins = 0) AS wins,
    sum(pts)::BIGINT AS total_pts, sum(reb)::BIGINT AS total_reb, sum(ast)::BIGINT AS total_ast
FROM facts
GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id))
