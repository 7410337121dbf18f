-- The span, runs and breaks of each career.
WITH credits AS (
    SELECT * FROM actor_films WHERE film_year IS NOT NULL
),
years AS (
    SELECT actorid, film_year - row_number() OVER career AS island,
        film_year - lag(film_year) OVER career - 1 AS pause
    FROM (SELECT DISTINCT actorid, film_year FROM credits)
    WINDOW career AS (PARTITION BY actorid ORDER BY film_year)
),
runs AS (
    SELECT actorid, count(*) AS length, max(pause) AS pause FROM years GROUP BY actorid, island
),
spans AS (
    SELECT actorid, min(film_year) AS first_year, max(film_year) AS last_year,
        count(DISTINCT film_year) AS active_years, count(DISTINCT filmid) AS film_count
    FROM credits
    GROUP BY actorid
)
SELECT spans.*, max(length) AS longest_run, count(*) - 1 AS comebacks,
    coalesce(max(pause), 0)::BIGINT AS longest_break
FROM spans JOIN runs USING (actorid)
GROUP BY ALL
