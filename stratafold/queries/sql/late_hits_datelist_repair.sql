WITH hits AS (
    SELECT *, event_time::DATE AS day,
        (received_at::DATE > event_time::DATE) IS TRUE AS is_late
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
days AS (
    SELECT user_id, day, bool_and(is_late) AS was_missed FROM hits GROUP BY ALL
),
january AS (
    SELECT DATE '2023-01-01' + n::INTEGER AS date FROM range(31) t(n)
)
SELECT user_id::VARCHAR AS user_id, date, list(day ORDER BY day DESC) AS dates_active,
    list(day ORDER BY day DESC) FILTER (was_missed) AS added_dates,
    bool_and(was_missed) AS is_new_row
FROM days JOIN january ON day <= date
GROUP BY ALL
HAVING bool_or(was_missed)
