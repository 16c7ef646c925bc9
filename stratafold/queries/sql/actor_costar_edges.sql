WITH casts AS (
    SELECT DISTINCT filmid, actor, min(film_year) OVER (PARTITION BY filmid) AS year
    FROM actor_films
)
SELECT a.actor AS subject_actor, b.actor AS object_actor, count(*) AS num_films,
    min(a.year) AS first_year, max(a.year) AS last_year
FROM casts a JOIN casts b ON a.filmid = b.filmid AND a.actor > b.actor
GROUP BY ALL
