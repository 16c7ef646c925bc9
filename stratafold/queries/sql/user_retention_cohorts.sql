WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
users AS (
    SELECT user_id, list(DISTINCT date_trunc('week', day)::DATE) AS weeks,
        list_min(weeks) AS cohort_week
    FROM hits
    GROUP BY user_id
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM hits
),
mondays AS (
    SELECT DISTINCT date_trunc('week', date)::DATE AS monday FROM calendar
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since,
    count(*) AS cohort_size, count(*) FILTER (list_contains(weeks, monday)) AS active_users,
    active_users / cohort_size AS retention
FROM users JOIN mondays ON monday >= cohort_week
GROUP BY cohort_week, monday
