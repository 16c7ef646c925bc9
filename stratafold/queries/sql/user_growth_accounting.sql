WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
days AS (
    SELECT DISTINCT user_id, day FROM hits
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM hits
),
states AS (
    SELECT date, user_id, min(day) = date AS is_new,
        bool_or(day = date) AS today, bool_or(day = date - 1) AS day_before
    FROM calendar JOIN days ON day <= date
    GROUP BY date, user_id
)
SELECT date, count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (today AND day_before) AS retained_users,
    count(*) FILTER (today AND NOT day_before AND NOT is_new) AS resurrected_users,
    count(*) FILTER (NOT today AND day_before) AS churned_users,
    count(*) FILTER (NOT today AND NOT day_before) AS stale_users
FROM states
GROUP BY date
