WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
ages AS (
    SELECT DISTINCT user_id, DATE '2023-01-31' - day AS age FROM hits
)
SELECT user_id::VARCHAR AS user_id, (count(*) FILTER (age <= 30))::INTEGER AS days_active,
    bool_or(age = 0) AS is_daily_active, bool_or(age < 7) AS is_weekly_active,
    bool_or(age BETWEEN 7 AND 13) AS was_active_week_before,
    bool_or(age <= 30) AS is_monthly_active
FROM ages
WHERE age >= 0
GROUP BY user_id
