WITH appearances AS (
    SELECT DISTINCT ON (game_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
)
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
    game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
    start_position, pts, team_id, team_abbreviation
FROM appearances
