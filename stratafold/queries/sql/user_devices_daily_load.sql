WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
browsers AS (
    SELECT device_id, max(browser_type) AS browser FROM devices GROUP BY device_id
)
SELECT user_id::VARCHAR AS user_id, DATE '2023-01-31' AS date,
    coalesce(browser, 'NA') AS browser_type,
    list_sort(list(DISTINCT day)) AS device_activity_datelist
FROM hits LEFT JOIN browsers USING (device_id)
WHERE day <= DATE '2023-01-31'
GROUP BY ALL
