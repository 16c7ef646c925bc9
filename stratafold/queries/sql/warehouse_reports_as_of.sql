WITH played AS (
    SELECT * FROM player_seasons WHERE season BETWEEN 1996 AND 2001
),
careers AS (
    SELECT player_name, 2001 - max(season) AS idle, list(pts::DOUBLE ORDER BY season) AS points
    FROM played GROUP BY player_name
),
hits AS (
    SELECT user_id, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
calendar AS (
    SELECT DISTINCT month + n::INTEGER AS day
    FROM hits JOIN range(31) t(n) ON n < day(last_day(month))
    WHERE month + n::INTEGER <= least(DATE '2023-01-03', (SELECT max(day) FROM hits))
)
SELECT 'lapsed_players' AS report, player_name AS subject, '2001' AS period,
    idle::BIGINT AS whole_value, NULL::DOUBLE AS real_value
FROM careers WHERE idle > 4
UNION ALL
SELECT 'star_first_latest_ratio', player_name, '2001', NULL,
    points[-1] / if(points[1] = 0, 1, points[1])
FROM careers WHERE points[-1] > 20
UNION ALL
SELECT 'player_history_unnest', player_name, season::VARCHAR, NULL, pts FROM played
UNION ALL
SELECT 'user_activity_masks', user_id::VARCHAR, '2023-01-03',
    sum(DISTINCT if(age <= 30, 2 ** (31 - age), 0))::BIGINT, NULL
FROM (SELECT user_id, DATE '2023-01-03' - day AS age FROM hits) WHERE age >= 0 GROUP BY user_id
UNION ALL
SELECT 'metric_arrays_daily_totals', 'site_hits', day::VARCHAR, count(user_id), NULL
FROM calendar LEFT JOIN hits USING (day) GROUP BY day
