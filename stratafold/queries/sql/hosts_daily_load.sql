WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
)
SELECT host, DATE '2023-01-31' AS date, list_sort(list(DISTINCT day)) AS host_activity_datelist
FROM hits
WHERE day <= DATE '2023-01-31'
GROUP BY host
