SELECT 'player_seasons' AS source_name, min(season) AS first_period, max(season) AS last_period,
    count(DISTINCT season) AS period_count, count(*) - count(season) AS undated_rows
FROM player_seasons
UNION ALL
SELECT 'actor_films' AS source_name, min(film_year) AS first_period, max(film_year) AS last_period,
    count(DISTINCT film_year) AS period_count, count(*) - count(film_year) AS undated_rows
FROM actor_films
UNION ALL
SELECT 'games' AS source_name, min(season) AS first_period, max(season) AS last_period,
    count(DISTINCT season) AS period_count, count(*) - count(season) AS undated_rows
FROM games
