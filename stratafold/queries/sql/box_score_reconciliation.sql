WITH lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
scores AS (
    SELECT game_id, pts_home, pts_away,
        (sum(pts) FILTER (team_id = home_team_id))::BIGINT AS box_home,
        (sum(pts) FILTER (team_id = visitor_team_id))::BIGINT AS box_away
    FROM games FULL JOIN lines USING (game_id)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN game_id NOT IN (SELECT game_id FROM games) THEN 'unknown_game'
        WHEN game_id NOT IN (SELECT game_id FROM lines) THEN 'no_box_score'
        WHEN box_home + box_away + pts_home + pts_away IS NULL THEN 'incomplete'
        WHEN box_home = pts_home AND box_away = pts_away THEN 'ok'
        ELSE 'mismatch' END AS status
FROM scores
