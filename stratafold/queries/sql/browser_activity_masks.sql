WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
browsers AS (
    SELECT device_id, max(browser_type) AS browser FROM devices GROUP BY device_id
),
ages AS (
    SELECT DISTINCT user_id, coalesce(browser, 'NA') AS browser_type, DATE '2023-01-31' - day AS age
    FROM hits LEFT JOIN browsers USING (device_id)
)
SELECT user_id::VARCHAR AS user_id, browser_type,
    lpad(bin(sum(if(age <= 30, 2 ** (31 - age), 0))::BIGINT), 32, '0') AS datelist_int,
    DATE '2023-01-31' AS date
FROM ages
WHERE age >= 0
GROUP BY user_id, browser_type
