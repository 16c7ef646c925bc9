WITH appearances AS (
    SELECT DISTINCT ON (game_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
meetings AS (
    SELECT a.game_id, a.player_id AS one, b.player_id AS other,
        a.pts AS own_pts, b.pts AS other_pts,
        (a.team_abbreviation = b.team_abbreviation) IS TRUE AS together
    FROM appearances a JOIN appearances b USING (game_id)
    WHERE a.player_name <> b.player_name
)
SELECT one AS subject_id, other AS object_id,
    if(together, 'shares_team', 'plays_against') AS edge_type,
    count(*) AS num_games, count(*) FILTER (season = 2022) AS new_games,
    sum(own_pts)::BIGINT AS subject_points, sum(other_pts)::BIGINT AS object_points
FROM meetings LEFT JOIN games USING (game_id)
WHERE one > other
GROUP BY one, other, together
HAVING new_games > 0
