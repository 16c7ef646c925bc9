WITH attributes AS (
    SELECT player_name, season, attribute_name, value
    FROM player_seasons UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (
        height, college, country, draft_year, draft_round, draft_number))
)
SELECT player_name, attribute_name,
    arg_max(value, season) FILTER (season <= 2022) AS load_value, max(value) AS backfill_value
FROM attributes
GROUP BY ALL
HAVING min(season) <= 2022 AND load_value IS DISTINCT FROM backfill_value
