WITH lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
facts AS (
    SELECT * FROM lines JOIN games USING (game_id)
)
SELECT team_id, season, team_id = home_team_id AS at_home, count(*) AS listed,
    count(*) FILTER (comment_text LIKE '%DNP%') AS did_not_play,
    count(*) FILTER (comment_text LIKE '%DND%') AS did_not_dress,
    count(*) FILTER (comment_text LIKE '%NWT%') AS not_with_team,
    count(*) FILTER (regexp_matches(comment_text, 'DNP|DND|NWT')) / count(*) AS absent_share
FROM facts
GROUP BY ALL
