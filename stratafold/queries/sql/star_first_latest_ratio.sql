WITH careers AS (
    SELECT player_name, t.year::INTEGER AS current_season,
        coalesce(list(struct_pack(season, gp, pts, reb, ast) ORDER BY season)
            FILTER (season >= 1996), []) AS season_stats
    FROM player_seasons JOIN generate_series(1996, 2022) t(year) ON season <= t.year
    WHERE season >= 1996
    GROUP BY ALL
)
SELECT player_name, current_season,
    season_stats[1].pts AS old_stat_pts, season_stats[1].season AS old_stat_season,
    season_stats[-1].pts AS latest_stat_pts, season_stats[-1].season AS latest_stat_season,
    latest_stat_pts::DOUBLE / if(old_stat_pts = 0, 1, old_stat_pts) AS pts_performance
FROM careers
WHERE latest_stat_pts > 20
ORDER BY pts_performance DESC NULLS FIRST
