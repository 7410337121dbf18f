-- The credits table after the deliveries since 2021 have been upserted into the earlier ones.
WITH latest AS (
    SELECT *, loaded_at >= '2021-01-01' AS is_update
    FROM actor_films
    QUALIFY row_number() OVER (
        PARTITION BY actorid, filmid, is_update
        ORDER BY loaded_at DESC, actor DESC, film DESC, film_year DESC, votes DESC, rating DESC) = 1
)
SELECT actorid, filmid, first(actor ORDER BY is_update) AS actor,
    first(film ORDER BY is_update) AS film, first(film_year ORDER BY is_update) AS film_year,
    last(votes ORDER BY is_update) AS votes, last(rating ORDER BY is_update) AS rating,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_update) THEN 'inserted'
        ELSE 'kept' END AS action
FROM latest
GROUP BY actorid, filmid
