-- Each credit with the actor's interval that holds the year before the film.
WITH credits AS (
    SELECT * FROM actor_films WHERE film_year <= 2021
),
years AS (
    SELECT actorid, unnest(range(greatest(min(film_year), 1970), 2022))::INT AS year
    FROM credits
    GROUP BY actorid
),
careers AS (
    SELECT actorid, year, avg(rating::DOUBLE) AS mean, max(film_year) = year AS is_active
    FROM years JOIN credits USING (actorid)
    WHERE film_year <= year
    GROUP BY actorid, year
),
states AS (
    SELECT actorid, year, is_active,
        CASE WHEN mean > 8 THEN 'star' WHEN mean > 7 THEN 'good' WHEN mean > 6 THEN 'average'
            ELSE 'bad' END AS quality_class
    FROM careers
),
islands AS (
    SELECT *,
        year - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY year)
            AS island
    FROM states
),
history AS (
    SELECT actorid, quality_class, is_active, min(year) AS start_date, max(year) AS end_date
    FROM islands
    GROUP BY actorid, quality_class, is_active, island
)
SELECT DISTINCT c.actorid, filmid, film_year, quality_class, is_active, start_date, end_date
FROM credits c
LEFT JOIN history h ON h.actorid = c.actorid AND film_year - 1 BETWEEN start_date AND end_date
