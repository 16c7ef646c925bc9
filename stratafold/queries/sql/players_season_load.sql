WITH careers AS (
    SELECT player_name,
        arg_max(height, season) AS height,
        arg_max(college, season) AS college,
        arg_max(country, season) AS country,
        arg_max(draft_year, season) AS draft_year,
        arg_max(draft_round, season) AS draft_round,
        arg_max(draft_number, season) AS draft_number,
        list(struct_pack(season, gp, pts, reb, ast) ORDER BY season) AS season_stats
    FROM player_seasons
    WHERE season <= 2022
    GROUP BY player_name
)
SELECT *,
    CASE WHEN season_stats[-1].pts > 20 THEN 'star' WHEN season_stats[-1].pts > 15 THEN 'good'
        WHEN season_stats[-1].pts > 10 THEN 'average' ELSE 'bad' END AS current_scoring_class,
    2022 - season_stats[-1].season AS years_since_last_session,
    2022 AS current_season,
    season_stats[-1].season = 2022 AS is_active
FROM careers
