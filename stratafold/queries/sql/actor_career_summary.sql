WITH credits AS (
    SELECT *, film_year - lag(film_year) OVER (PARTITION BY actor ORDER BY film_year) - 1 AS pause
    FROM actor_films
    WHERE film_year IS NOT NULL
)
SELECT actor, min(film_year) AS first_year, max(film_year) AS last_year,
    count(DISTINCT film_year)::INTEGER AS active_years,
    greatest(max(pause), 0) AS longest_break,
    count(DISTINCT filmid) AS film_count,
    sum(rating::DOUBLE * votes) FILTER (votes > 0)
        / sum(votes) FILTER (votes > 0 AND rating IS NOT NULL) AS weighted_rating,
    first(filmid ORDER BY rating DESC, votes DESC NULLS LAST, filmid)
        FILTER (rating IS NOT NULL AND filmid IS NOT NULL) AS best_filmid
FROM credits
GROUP BY actor
