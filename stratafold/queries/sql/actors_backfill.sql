WITH years AS (
    SELECT actor, t.year::INTEGER AS current_year,
        coalesce(list(struct_pack(film, votes, rating, filmid) ORDER BY film_year,
                filmid NULLS FIRST, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST)
            FILTER (film_year >= 1970), []) AS films,
        avg(rating::DOUBLE) FILTER (film_year = t.year) AS mean_rating,
        bool_or(film_year = t.year) AS is_active
    FROM actor_films JOIN generate_series(1970, 2021) t(year) ON film_year <= t.year
    GROUP BY ALL
)
SELECT actor, current_year, films,
    CASE WHEN mean_rating > 8 THEN 'star' WHEN mean_rating > 7 THEN 'good'
        WHEN mean_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class,
    is_active
FROM years
