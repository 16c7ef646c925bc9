WITH hits AS (
    SELECT *, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
daily AS (
    SELECT user_id, month, day, count(*) AS hits FROM hits GROUP BY ALL
),
months AS (
    SELECT user_id, month AS month_start, sum(hits)::BIGINT AS hits,
        count(*)::INTEGER AS active_days, first(day ORDER BY daily.hits DESC, day) AS peak_date
    FROM daily
    GROUP BY ALL
)
SELECT now.*, coalesce(before.hits, 0) AS previous_hits, now.hits / before.hits AS growth
FROM months now
LEFT JOIN months before
    ON before.user_id = now.user_id AND before.month_start + INTERVAL 1 MONTH = now.month_start
