WITH versions AS (
    SELECT *, 'added' AS change_type FROM actor_films
    UNION ALL
    SELECT *, 'removed' FROM actor_films WHERE (year(received_on) > film_year) IS NOT TRUE
),
years AS (
    SELECT actor, change_type, t.year::INTEGER AS year,
        avg(rating::DOUBLE) FILTER (film_year = t.year) AS mean_rating,
        bool_or(film_year = t.year) AS is_active
    FROM versions JOIN generate_series(1970, 2021) t(year) ON film_year <= t.year
    GROUP BY ALL
),
islands AS (
    SELECT *,
        CASE WHEN mean_rating > 8 THEN 'star' WHEN mean_rating > 7 THEN 'good'
            WHEN mean_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class,
        year - row_number() OVER (
            PARTITION BY actor, change_type, quality_class, is_active ORDER BY year) AS island
    FROM years
),
runs AS (
    SELECT actor, change_type, quality_class, is_active,
        min(year) AS start_date, max(year) AS end_date
    FROM islands
    GROUP BY actor, change_type, quality_class, is_active, island
)
SELECT * EXCLUDE (change_type), min(change_type) AS change_type
FROM runs
GROUP BY ALL
HAVING count(*) = 1
