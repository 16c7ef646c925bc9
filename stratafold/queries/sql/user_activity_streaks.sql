WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
days AS (
    SELECT DISTINCT user_id, day FROM hits
),
islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS island
    FROM days
),
streaks AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS length
    FROM islands
    GROUP BY user_id, island
)
SELECT user_id, sum(length)::INTEGER AS active_days, count(*)::INTEGER AS streak_count,
    max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS longest_start,
    max(if(last_day = (SELECT max(day) FROM days), length, 0)) AS current_streak
FROM streaks
GROUP BY user_id
