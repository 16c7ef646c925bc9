WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE event_time IS NOT NULL
),
browsers AS (
    SELECT device_id, max(browser_type) AS browser FROM devices GROUP BY device_id
),
activity AS (
    SELECT 'users_cumulated' AS table_name, [user_id::VARCHAR] AS key, day FROM hits
    UNION
    SELECT 'user_devices_cumulated', [user_id::VARCHAR, coalesce(browser, 'NA')], day
    FROM hits LEFT JOIN browsers USING (device_id)
    UNION
    SELECT 'hosts_cumulated', [host], day FROM hits
    UNION
    SELECT 'array_metrics', [user_id::VARCHAR], day FROM hits
    UNION
    SELECT 'host_activity_reduced', [host], day FROM hits WHERE user_id IS NOT NULL
),
loads AS (
    SELECT DATE '2023-01-31' + n::INTEGER AS load_date,
        unnest(['users_cumulated', 'user_devices_cumulated', 'hosts_cumulated', 'array_metrics',
            'host_activity_reduced']) AS table_name
    FROM range(3) t(n)
)
SELECT load_date, l.table_name, count(DISTINCT key) AS row_count,
    if(l.table_name = 'array_metrics', row_count * day(load_date), count(key)) AS element_count
FROM loads l
LEFT JOIN activity a
    ON a.table_name = l.table_name AND list_count(key) = len(key) AND day <= load_date
    AND (l.table_name LIKE '%cumulated' OR day >= date_trunc('month', load_date))
GROUP BY load_date, l.table_name
