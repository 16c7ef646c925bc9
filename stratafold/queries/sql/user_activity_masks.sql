WITH hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
ages AS (
    SELECT DISTINCT user_id, DATE '2023-01-31' - day AS age FROM hits
)
SELECT user_id::VARCHAR AS user_id,
    lpad(bin(sum(DISTINCT if(age <= 30, 2 ** (31 - age), 0))::BIGINT), 32, '0') AS datelist_int,
    lpad(bin(sum(if(age <= 30, 2 ** (32 - age), 0))::BIGINT % 4294967296), 32, '0')
        AS datelist_int_literal,
    DATE '2023-01-31' AS date
FROM ages
WHERE age >= 0
GROUP BY user_id
ORDER BY datelist_int
