WITH browsers AS (
    SELECT device_id, max(browser_type) AS browser FROM devices GROUP BY device_id
)
SELECT DISTINCT user_id::VARCHAR AS user_id, b.device_id, browser AS browser_type, event_time
FROM web_events e LEFT JOIN browsers b ON b.device_id = e.device_id
WHERE user_id IS NOT NULL
