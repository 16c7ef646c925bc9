WITH hits AS (
    SELECT *, event_time::DATE AS day,
        (received_at::DATE > event_time::DATE) IS TRUE AS is_late
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT day AS event_date, count(*) AS hits, count(*) FILTER (is_late) AS late_hits,
    count(DISTINCT user_id) AS active_users,
    active_users - count(DISTINCT user_id) FILTER (NOT is_late) AS missed_users,
    max(if(is_late, received_at::DATE - day, 0))::INTEGER AS max_delay_days
FROM hits
GROUP BY day
