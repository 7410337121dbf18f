-- The actor history as of 2021 and of 2022, with each actor's number of credits by then.
WITH credits AS (
    SELECT * FROM actor_films WHERE film_year <= 2022
),
years AS (
    SELECT actorid, unnest(range(greatest(min(film_year), 1970), 2023))::INT AS year
    FROM credits
    GROUP BY actorid
),
careers AS (
    SELECT actorid, year, avg(rating::DOUBLE) AS mean, max(film_year) = year AS is_active,
        count(*) AS film_count,
        first(actor ORDER BY film_year DESC, actor DESC) FILTER (actor IS NOT NULL) AS name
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
    SELECT current_year, actorid, quality_class, is_active,
        min(year) AS start_date, max(year) AS end_date
    FROM islands JOIN (VALUES (2021), (2022)) AS closes(current_year) ON year <= current_year
    GROUP BY current_year, actorid, quality_class, is_active, island
)
SELECT current_year, h.actorid, coalesce(named.name, '-') AS actor_name, quality_class,
    h.is_active, start_date, end_date, counted.film_count
FROM history h
    JOIN careers named ON named.actorid = h.actorid AND named.year = greatest(end_date, 2020)
    JOIN careers counted ON counted.actorid = h.actorid AND counted.year = current_year
