WITH years AS (
    SELECT actor, film_year, count(*) AS rated_credits, avg(rating::DOUBLE) AS year_rating
    FROM actor_films
    WHERE film_year IS NOT NULL AND rating IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    lag(year_rating) OVER (PARTITION BY actor ORDER BY film_year) AS previous_rating,
    (SELECT avg(rating::DOUBLE) FROM actor_films f
     WHERE f.actor = y.actor AND y.film_year - f.film_year BETWEEN 0 AND 2) AS recent_rating,
    (SELECT avg(rating::DOUBLE) FROM actor_films f
     WHERE f.actor = y.actor AND f.film_year <= y.film_year) AS career_rating
FROM years y
