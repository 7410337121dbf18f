-- Every year since each actor's debut, and whether they had a film in it.
WITH credits AS (
    SELECT * FROM actor_films WHERE film_year <= 2020
),
years AS (
    SELECT actorid, unnest(range(greatest(min(film_year), 1970), 2021))::INT AS year
    FROM credits
    GROUP BY actorid
)
SELECT actorid, year, bool_or(film_year = year) AS is_active
FROM years JOIN credits USING (actorid)
GROUP BY actorid, year
