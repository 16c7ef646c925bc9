WITH winners AS (
    SELECT DISTINCT ON (player_name, season) * EXCLUDE (correction_id, received_on)
    FROM player_season_corrections
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    ORDER BY received_on DESC NULLS LAST, correction_id DESC
),
seasons AS MATERIALIZED (
    SELECT false AS is_corrected, * FROM player_seasons
    UNION ALL
    SELECT true, * FROM player_seasons ANTI JOIN winners USING (player_name, season)
    UNION ALL
    SELECT true, * FROM winners
),
attributes AS (
    SELECT is_corrected, player_name, max(height) AS height, max(college) AS college,
        max(country) AS country, max(draft_year) AS draft_year, max(draft_round) AS draft_round,
        max(draft_number) AS draft_number
    FROM seasons
    GROUP BY ALL
),
careers AS (
    SELECT is_corrected, player_name, t.year::INTEGER AS current_season,
        coalesce(list(struct_pack(season, gp, pts, reb, ast) ORDER BY season)
            FILTER (season >= 1996), []) AS season_stats
    FROM seasons JOIN generate_series(1996, 2022) t(year) ON season <= t.year
    GROUP BY ALL
),
snapshots AS MATERIALIZED (
    SELECT attributes.*, season_stats,
        CASE WHEN season_stats[-1].pts > 20 THEN 'star' WHEN season_stats[-1].pts > 15 THEN 'good'
            WHEN season_stats[-1].pts > 10 THEN 'average' ELSE 'bad' END AS current_scoring_class,
        current_season - season_stats[-1].season AS years_since_last_session, current_season,
        years_since_last_session = 0 AS is_active,
        (height, college, country, draft_year, draft_round, draft_number, season_stats) AS content
    FROM careers JOIN attributes USING (is_corrected, player_name)
),
islands AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_name, current_scoring_class, is_active ORDER BY current_season) AS island
    FROM snapshots
    WHERE is_corrected
),
earlier AS (
    SELECT player_name, current_season, content AS old FROM snapshots WHERE NOT is_corrected
)
SELECT * EXCLUDE (is_corrected, content, island, old),
    min(current_season) OVER run AS start_season, max(current_season) OVER run AS end_season,
    CASE WHEN old IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM content THEN 'updated'
        ELSE 'untouched' END AS outcome
FROM islands LEFT JOIN earlier USING (player_name, current_season)
WINDOW run AS (PARTITION BY player_name, current_scoring_class, is_active, island)
