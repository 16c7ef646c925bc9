WITH lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
facts AS (
    SELECT * FROM lines JOIN games USING (game_id)
)
SELECT player_name AS dim_player_name, count(*) FILTER (comment_text LIKE '%NWT%') AS bailed_num
FROM facts
GROUP BY ALL
ORDER BY bailed_num DESC
