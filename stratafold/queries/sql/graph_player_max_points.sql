WITH appearances AS (
    SELECT DISTINCT ON (game_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
names AS (
    SELECT player_id, max(player_name) AS name FROM game_details GROUP BY player_id
)
SELECT name AS player_name, max(pts) AS max_pts
FROM names JOIN appearances USING (player_id)
GROUP BY name
ORDER BY max_pts DESC NULLS FIRST
