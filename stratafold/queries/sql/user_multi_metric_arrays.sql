WITH hits AS (
    SELECT *, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
grid AS (
    SELECT DISTINCT user_id, month, month + n::INTEGER AS day
    FROM hits JOIN range(31) t(n) ON n < day(last_day(month))
    WHERE month + n::INTEGER <= (SELECT max(day) FROM hits)
),
daily AS (
    SELECT user_id, month, day, count(event_time) AS site_hits,
        count(DISTINCT host) AS hosts_visited, count(DISTINCT device_id) AS devices_used
    FROM grid LEFT JOIN hits USING (user_id, month, day)
    GROUP BY ALL
)
SELECT user_id, month AS month_start, metric_name, list(value::FLOAT ORDER BY day) AS metric_array
FROM daily UNPIVOT (value FOR metric_name IN (site_hits, hosts_visited, devices_used))
GROUP BY ALL
