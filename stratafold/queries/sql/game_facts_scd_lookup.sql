WITH lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
facts AS (
    SELECT * FROM lines JOIN games USING (game_id)
),
careers AS (
    SELECT player_name, t.year::INTEGER AS current_season,
        coalesce(list(struct_pack(season, gp, pts, reb, ast) ORDER BY season)
            FILTER (season >= 1996), []) AS season_stats
    FROM player_seasons JOIN generate_series(1996, 2022) t(year) ON season <= t.year
    GROUP BY ALL
),
snapshots AS (
    SELECT *,
        CASE WHEN season_stats[-1].pts > 20 THEN 'star' WHEN season_stats[-1].pts > 15 THEN 'good'
            WHEN season_stats[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
        current_season - season_stats[-1].season AS idle,
        idle = 0 AS is_active
    FROM careers
),
islands AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS island
    FROM snapshots
),
runs AS (
    SELECT player_name, scoring_class, is_active,
        min(current_season) AS start_season, max(current_season) AS end_season
    FROM islands
    GROUP BY player_name, scoring_class, is_active, island
)
SELECT game_id, team_id, player_id, season, scoring_class, is_active, start_season, end_season
FROM facts
LEFT JOIN runs
    ON runs.player_name = facts.player_name AND season BETWEEN start_season AND end_season
