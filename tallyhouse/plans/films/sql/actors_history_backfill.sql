-- Runs of years in which an actor's class and activity stay the same, as of 2020.
WITH credits AS (
    SELECT * FROM actor_films WHERE film_year <= 2020
),
years AS (
    SELECT actorid, unnest(range(greatest(min(film_year), 1970), 2021))::INT AS year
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
),
names AS (
    SELECT actorid, first(actor ORDER BY film_year DESC, actor DESC) AS name
    FROM credits
    WHERE actor IS NOT NULL
    GROUP BY actorid
)
SELECT actorid, coalesce(name, '-') AS actor_name, quality_class, is_active, start_date, end_date,
    2020 AS current_year
FROM history LEFT JOIN names USING (actorid)
