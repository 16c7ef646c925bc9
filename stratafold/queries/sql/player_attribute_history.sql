WITH islands AS (
    SELECT *, season - row_number() OVER (
        PARTITION BY player_name, height, college, country ORDER BY season) AS island
    FROM player_seasons
)
SELECT player_name, height, college, country,
    min(season) AS start_season, max(season) AS end_season,
    (row_number() OVER (PARTITION BY player_name ORDER BY min(season)))::INTEGER AS version
FROM islands
GROUP BY player_name, height, college, country, island
