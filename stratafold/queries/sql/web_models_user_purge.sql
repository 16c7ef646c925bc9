WITH robots AS (
    SELECT user_id FROM web_events WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING 100 * count(*) > 5 * (SELECT count(*) FROM web_events)
),
hits AS MATERIALIZED (
    SELECT stage, user_id, host, coalesce(browser, 'NA') AS browser, event_time::DATE AS day,
        date_trunc('month', event_time) AS month
    FROM (
        SELECT 'before' AS stage, * FROM web_events
        UNION ALL
        SELECT 'after', * FROM web_events ANTI JOIN robots USING (user_id)
    )
    LEFT JOIN (SELECT device_id, max(browser_type) AS browser FROM devices GROUP BY ALL)
        USING (device_id)
    WHERE event_time IS NOT NULL
),
stored(table_name, stage, total, visitors) AS (
    SELECT 'users_cumulated', stage, count(DISTINCT day), NULL
    FROM hits JOIN range(31) t(n) ON day <= DATE '2023-01-01' + n::INTEGER
    WHERE user_id IS NOT NULL GROUP BY stage, user_id, n
    UNION ALL
    SELECT 'user_devices_cumulated', stage, count(DISTINCT day), NULL
    FROM hits WHERE user_id IS NOT NULL AND day <= '2023-01-31' GROUP BY stage, user_id, browser
    UNION ALL
    SELECT 'hosts_cumulated', stage, count(DISTINCT day), NULL
    FROM hits WHERE host IS NOT NULL AND day <= '2023-01-31' GROUP BY stage, host
    UNION ALL
    SELECT 'array_metrics', stage, count(*), NULL
    FROM hits WHERE user_id IS NOT NULL GROUP BY stage, user_id, month
    UNION ALL
    SELECT 'host_activity_reduced', stage, count(*), count(DISTINCT (user_id, day))
    FROM hits WHERE user_id IS NOT NULL AND host IS NOT NULL GROUP BY stage, host, month
),
grid AS (
    SELECT unnest(['users_cumulated', 'user_devices_cumulated', 'hosts_cumulated', 'array_metrics',
        'host_activity_reduced']) AS table_name, stage
    FROM (VALUES ('before'), ('after')) t(stage)
)
SELECT table_name, stage, count(total) AS row_count, coalesce(sum(total), 0)::BIGINT AS total,
    if(table_name = 'host_activity_reduced', coalesce(sum(visitors), 0), NULL)::BIGINT AS visitors
FROM grid LEFT JOIN stored USING (table_name, stage)
GROUP BY table_name, stage
