WITH hits AS (
    SELECT *, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month,
        (received_at::DATE > event_time::DATE) IS TRUE AS is_late
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
grid AS (
    SELECT DISTINCT user_id, month, month + n::INTEGER AS day
    FROM hits JOIN range(31) t(n) ON n < day(last_day(month))
),
daily AS (
    SELECT user_id, month, day, count(event_time) AS site_hits,
        count(*) FILTER (is_late) AS late_hits
    FROM grid LEFT JOIN hits USING (user_id, month, day)
    GROUP BY ALL
)
SELECT user_id, month AS month_start, 'site_hits' AS metric_name,
    list(site_hits::FLOAT ORDER BY day) AS metric_array,
    CASE sum(late_hits) WHEN 0 THEN 'untouched' WHEN sum(site_hits) THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM daily
GROUP BY user_id, month
