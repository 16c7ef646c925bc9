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
),
pairs AS (
    SELECT one AS player_id, other,
        count(*) FILTER (together) AS with_games, count(*) FILTER (NOT together) AS against_games
    FROM meetings
    GROUP BY ALL
),
players AS (
    SELECT DISTINCT player_id FROM game_details
)
SELECT player_id,
    count(*) FILTER (with_games > 0) AS teammates,
    count(*) FILTER (against_games > 0) AS opponents,
    count(*) FILTER (with_games > 0 AND against_games > 0) AS both_ways,
    first(other ORDER BY with_games DESC, other) FILTER (with_games > 0) AS top_teammate_id,
    first(other ORDER BY against_games DESC, other) FILTER (against_games > 0) AS top_rival_id
FROM players LEFT JOIN pairs USING (player_id)
GROUP BY player_id
