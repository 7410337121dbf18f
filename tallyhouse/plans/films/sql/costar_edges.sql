-- Ordered pairs of actors with their common films.
WITH casts AS (
    SELECT actorid, filmid, min(film_year) AS year FROM actor_films GROUP BY ALL
)
SELECT a.actorid AS subject_actorid, b.actorid AS object_actorid, count(*) AS num_films,
    min(a.year) AS first_year, max(a.year) AS last_year
FROM casts a JOIN casts b USING (filmid)
WHERE a.actorid != b.actorid
GROUP BY ALL
