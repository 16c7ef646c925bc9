WITH debuts AS (
    SELECT player_name, min(season) AS cohort_season
    FROM player_seasons
    WHERE season BETWEEN 1996 AND 2022
    GROUP BY player_name
)
SELECT cohort_season, (t.year - cohort_season)::INTEGER AS seasons_since,
    count(*) AS cohort_size, count(season) AS active_players,
    count(season) / count(*) AS retention, avg(pts) AS avg_pts
FROM debuts
JOIN generate_series(1996, 2022) t(year) ON t.year >= cohort_season
LEFT JOIN player_seasons s ON s.player_name = debuts.player_name AND s.season = t.year
GROUP BY ALL
