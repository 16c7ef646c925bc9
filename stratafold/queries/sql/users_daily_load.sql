WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id::VARCHAR AS user_id, list_reverse_sort(list(DISTINCT day)) AS dates_active,
    DATE '2023-01-31' AS date
FROM hits
WHERE day <= DATE '2023-01-31'
GROUP BY ALL
