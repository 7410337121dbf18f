-- The intervals that differ between the history known at the end of 2020 and the full one.
WITH old_credits AS (
    SELECT * FROM actor_films WHERE film_year <= 2020 AND loaded_at < '2021-01-01'
),
old_years AS (
    SELECT actorid, unnest(range(greatest(min(film_year), 1970), 2021))::INT AS year
    FROM old_credits
    GROUP BY actorid
),
old_careers AS (
    SELECT actorid, year, avg(rating::DOUBLE) AS mean, max(film_year) = year AS is_active
    FROM old_years JOIN old_credits USING (actorid)
    WHERE film_year <= year
    GROUP BY actorid, year
),
old_states AS (
    SELECT actorid, year, is_active,
        CASE WHEN mean > 8 THEN 'star' WHEN mean > 7 THEN 'good' WHEN mean > 6 THEN 'average'
            ELSE 'bad' END AS quality_class
    FROM old_careers
),
old_islands AS (
    SELECT *,
        year - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY year)
            AS island
    FROM old_states
),
old_history AS (
    SELECT actorid, quality_class, is_active, min(year) AS start_date, max(year) AS end_date
    FROM old_islands
    GROUP BY actorid, quality_class, is_active, island
),
credits AS (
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
)
SELECT actorid, start_date,
    CASE WHEN o.end_date IS NULL THEN 'inserted' WHEN n.end_date IS NULL THEN 'deleted'
        ELSE 'updated' END AS change,
    o.quality_class AS old_quality_class, o.is_active AS old_is_active, o.end_date AS old_end_date,
    n.quality_class AS new_quality_class, n.is_active AS new_is_active, n.end_date AS new_end_date
FROM old_history o FULL JOIN history n USING (actorid, start_date)
WHERE (o.quality_class, o.is_active, o.end_date)
    IS DISTINCT FROM (n.quality_class, n.is_active, n.end_date)
