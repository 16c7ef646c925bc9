WITH latest AS (
    SELECT DISTINCT ON (actor, filmid, is_late)
        (year(received_on) > film_year) IS TRUE AS is_late, received_on, * EXCLUDE (received_on)
    FROM actor_films
    WHERE filmid IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
SELECT actor, first(film_year ORDER BY is_late) AS film_year, first(film ORDER BY is_late) AS film,
    last(votes ORDER BY is_late) AS votes, last(rating ORDER BY is_late) AS rating,
    filmid, first(received_on ORDER BY is_late) AS received_on
FROM latest
GROUP BY actor, filmid
