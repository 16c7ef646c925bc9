WITH careers AS (
    SELECT player_name, t.year::INTEGER AS current_season,
        coalesce(list(struct_pack(season, gp, pts, reb, ast) ORDER BY season)
            FILTER (season >= 1996), []) AS season_stats
    FROM player_seasons JOIN generate_series(1996, 2022) t(year) ON season <= t.year
    WHERE season >= 1996
    GROUP BY ALL
),
snapshots AS (
    SELECT *,
        CASE WHEN season_stats[-1].pts > 20 THEN 'star' WHEN season_stats[-1].pts > 15 THEN 'good'
            WHEN season_stats[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
        current_season - season_stats[-1].season AS idle,
        idle = 0 AS is_active
    FROM careers
)
SELECT player_name, scoring_class AS current_scoring_class, idle AS years_since_last_session,
    season_stats, current_season
FROM snapshots
WHERE idle > 4
