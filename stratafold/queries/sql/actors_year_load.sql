WITH years AS (
    SELECT actor, 2021 AS current_year,
        coalesce(list(struct_pack(film, votes, rating, filmid) ORDER BY film_year,
                filmid NULLS FIRST, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST)
            FILTER (film IS NOT NULL), []) AS films,
        avg(rating::DOUBLE) FILTER (film_year = 2021) AS mean_rating,
        bool_or(film_year = 2021) AS is_active
    FROM actor_films
    WHERE film_year <= 2021
    GROUP BY actor
)
SELECT actor, current_year, films,
    CASE WHEN mean_rating > 8 THEN 'star' WHEN mean_rating > 7 THEN 'good'
        WHEN mean_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class,
    is_active
FROM years
