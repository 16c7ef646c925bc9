WITH lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
facts AS (
    SELECT * FROM lines JOIN games USING (game_id)
),
scored AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id ORDER BY game_date_est, game_id, team_id) AS number
    FROM facts
    WHERE pts IS NOT NULL AND game_date_est IS NOT NULL
)
SELECT player_id, game_id, team_id, game_date_est AS game_date, pts,
    avg(pts) OVER (career ROWS 9 PRECEDING) AS form_pts,
    (sum(pts) OVER career)::BIGINT AS career_pts,
    (number - max(if(pts > 10, 0, number)) OVER career)::INTEGER AS streak
FROM scored
WINDOW career AS (PARTITION BY player_id ORDER BY number)
