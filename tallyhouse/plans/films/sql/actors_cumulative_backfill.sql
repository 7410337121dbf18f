-- Each actor's films so far, class and activity in every year through 2020.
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
names AS (
    SELECT actorid, first(actor ORDER BY film_year DESC, actor DESC) AS name
    FROM credits
    WHERE actor IS NOT NULL
    GROUP BY actorid
)
SELECT coalesce(name, '-') AS actor, actorid,
    list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
        ORDER BY film_year, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST, filmid)
            AS films,
    year, quality_class, is_active
FROM states JOIN credits USING (actorid) LEFT JOIN names USING (actorid)
WHERE film_year <= year
GROUP BY name, actorid, year, quality_class, is_active
