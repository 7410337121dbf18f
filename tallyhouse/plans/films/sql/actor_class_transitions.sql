-- Actors per year, class a year earlier and class now.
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
moves AS (
    SELECT s.year, coalesce(p.quality_class, 'new') AS from_class, s.quality_class AS to_class,
        count(*) AS actor_count
    FROM states s LEFT JOIN states p ON p.actorid = s.actorid AND p.year = s.year - 1
    GROUP BY ALL
)
SELECT *, actor_count / sum(actor_count) OVER (PARTITION BY year, from_class) AS share
FROM moves
