-- The size and activity of each class in each year.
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
grid AS (
    SELECT range::INT AS year, unnest(['star', 'good', 'average', 'bad']) AS quality_class
    FROM range(1970, 2021)
),
sizes AS (
    SELECT year, quality_class, count(actorid) AS actor_count,
        count(*) FILTER (is_active) AS active_count
    FROM grid LEFT JOIN states USING (year, quality_class)
    GROUP BY ALL
)
SELECT *,
    active_count / nullif(lag(active_count) OVER (PARTITION BY quality_class ORDER BY year), 0)
        AS active_ratio
FROM sizes
