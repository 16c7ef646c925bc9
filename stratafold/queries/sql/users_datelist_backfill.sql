WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
january AS (
    SELECT DATE '2023-01-01' + n::INTEGER AS date FROM range(31) t(n)
)
SELECT user_id::VARCHAR AS user_id, list_reverse_sort(list(DISTINCT day)) AS dates_active, date
FROM hits JOIN january ON day <= date
GROUP BY ALL
