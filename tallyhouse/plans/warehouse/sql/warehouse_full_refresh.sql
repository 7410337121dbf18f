-- The number of rows in each of the ten warehouse tables.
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
kept AS (
    SELECT *
    FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id
        ORDER BY team_id DESC, team_abbreviation DESC, player_name DESC, start_position DESC,
            comment_text DESC, min_played DESC, fgm DESC, fga DESC, fg3m DESC, fg3a DESC, ftm DESC,
            fta DESC, oreb DESC, dreb DESC, reb DESC, ast DESC, stl DESC, blk DESC, turnovers DESC,
            pf DESC, pts DESC, plus_minus DESC) = 1
),
meetings AS (
    SELECT game_id, a.player_id AS player, b.player_id AS other, a.pts, b.pts AS other_pts,
        if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type
    FROM kept a JOIN kept b USING (game_id)
    WHERE a.player_id != b.player_id
),
hits AS (
    SELECT *, DATE '2023-01-31' - event_time::DATE AS age
    FROM web_events
    WHERE event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
known_hits AS (
    SELECT * FROM hits SEMI JOIN devices USING (device_id)
),
parts(table_name, size) AS (
    SELECT 'actors', count(*) FROM states
    UNION ALL
    SELECT 'actors_history_scd', count(*) FROM history
    UNION ALL
    SELECT 'fct_game_details', count(DISTINCT (game_id, team_id, player_id))
    FROM game_details JOIN games USING (game_id)
    UNION ALL
    SELECT 'users_cumulated', sum(days)
    FROM (SELECT max(age) + 1 AS days FROM hits WHERE user_id IS NOT NULL GROUP BY user_id)
    UNION ALL
    SELECT 'hosts_cumulated', sum(days)
    FROM (SELECT max(age) + 1 AS days FROM hits WHERE host IS NOT NULL GROUP BY host)
    UNION ALL
    SELECT 'user_devices_cumulated', sum(days)
    FROM (SELECT max(age) + 1 AS days FROM known_hits WHERE user_id IS NOT NULL GROUP BY user_id)
    UNION ALL
    SELECT 'array_metrics', count(DISTINCT user_id) FROM hits WHERE age < 31
    UNION ALL
    SELECT 'host_array_metrics', count(DISTINCT host) FROM hits WHERE age < 31
    UNION ALL
    SELECT 'vertices', count(*) FROM games
    UNION ALL
    SELECT 'vertices', count(DISTINCT player_id) FROM game_details
    UNION ALL
    SELECT 'vertices', count(DISTINCT team_id) FROM teams
    UNION ALL
    SELECT 'edges', count(*) FROM kept
    UNION ALL
    SELECT 'edges', count(DISTINCT (player, other, edge_type)) FROM meetings
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS row_count
FROM parts
GROUP BY table_name
