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
links AS (
    SELECT DISTINCT one, other FROM meetings WHERE together
),
closed AS (
    SELECT a.one AS player_id, count(*) AS found
    FROM links a
    JOIN links b ON b.one = a.one AND b.other > a.other
    JOIN links c ON c.one = a.other AND c.other = b.other
    GROUP BY ALL
),
players AS (
    SELECT DISTINCT player_id FROM game_details
),
counts AS (
    SELECT player_id, (SELECT count(*) FROM links WHERE one = player_id) AS degree,
        coalesce(found, 0) AS triangles
    FROM players LEFT JOIN closed USING (player_id)
)
SELECT *, if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering FROM counts
