-- Yearly actor states with their predecessors, changes and streak numbers.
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
compared AS (
    SELECT s.actorid, s.year, s.quality_class, s.is_active,
        p.quality_class AS previous_quality_class, p.is_active AS previous_is_active,
        coalesce(s.quality_class != p.quality_class OR s.is_active != p.is_active, false)::INT
            AS change_indicator
    FROM states s LEFT JOIN states p ON p.actorid = s.actorid AND p.year = s.year - 1
)
SELECT *, (sum(change_indicator) OVER (PARTITION BY actorid ORDER BY year))::BIGINT
    AS streak_identifier
FROM compared
