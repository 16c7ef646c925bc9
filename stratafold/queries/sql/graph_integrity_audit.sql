WITH vertices AS (
    SELECT game_id AS id, 'game' AS type FROM games
    UNION
    SELECT team_id, 'team' FROM teams
),
reached AS (
    SELECT game_id AS id, 'game' AS type, count(DISTINCT player_id) AS edges
    FROM game_details GROUP BY game_id
    UNION ALL
    SELECT team_id, 'team', count(DISTINCT player_id) FROM game_details GROUP BY team_id
)
SELECT id::VARCHAR AS identifier, type, 'missing_vertex' AS problem, edges AS edge_count
FROM reached ANTI JOIN vertices USING (id, type)
UNION ALL
SELECT id::VARCHAR, type, 'no_edges', 0
FROM vertices ANTI JOIN reached USING (id, type)
