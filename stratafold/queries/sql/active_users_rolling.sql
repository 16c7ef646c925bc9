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
)
SELECT date,
    count(DISTINCT user_id) FILTER (day = date) AS dau,
    count(DISTINCT user_id) FILTER (day > date - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN days ON day BETWEEN date - 30 AND date
GROUP BY date
