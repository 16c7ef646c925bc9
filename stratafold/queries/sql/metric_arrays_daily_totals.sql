WITH hits AS (
    SELECT *, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
grid AS (
    SELECT DISTINCT 'site_hits' AS metric_name, month, month + n::INTEGER AS day
    FROM hits JOIN range(31) t(n) ON n < day(last_day(month))
    WHERE month + n::INTEGER <= (SELECT max(day) FROM hits)
)
SELECT metric_name, day AS month_date, count(event_time) AS hits
FROM grid LEFT JOIN hits USING (day)
GROUP BY ALL
