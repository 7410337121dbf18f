-- The checks on a fresh warehouse, where only edges to unknown games can be unmatched.
WITH credits AS (
    SELECT * FROM actor_films WHERE film_year <= 2020
),
years AS (
    SELECT actorid, unnest(range(greatest(min(film_year), 1970), 2021))::INT AS year
    FROM credits
    GROUP BY actorid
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
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
carried AS (
    SELECT *, unnest(generate_series(day, DATE '2023-01-31', INTERVAL 1 DAY)) AS stored_on FROM hits
),
checks(check_name, checked_rows, unmatched_rows) AS (
    SELECT unnest(['actor_years_in_history', 'history_years_in_actors']), count(*), 0 FROM years
    UNION ALL
    SELECT 'years_in_history_versions', least(count(*), 1), 0 FROM years
    UNION ALL
    SELECT 'days_in_users_cumulated', count(DISTINCT (user_id, stored_on)), 0
    FROM carried
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'days_in_hosts_cumulated', count(DISTINCT (host, stored_on)), 0
    FROM carried
    WHERE host IS NOT NULL
    UNION ALL
    SELECT 'days_in_user_devices_cumulated', count(DISTINCT (user_id, stored_on)), 0
    FROM carried JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'edge_ends_in_vertices',
        2 * (count(*) + (SELECT count(DISTINCT (player, other, edge_type)) FROM meetings)),
        count(*) FILTER (game_date_est IS NULL)
    FROM kept LEFT JOIN games USING (game_id)
    UNION ALL
    SELECT 'facts_in_edges', count(DISTINCT (game_id, team_id, player_id)), 0
    FROM game_details JOIN games USING (game_id)
    UNION ALL
    SELECT 'browser_days_in_user_lists', count(DISTINCT (user_id, browser_type, day)), 0
    FROM hits JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT unnest(['user_array_days_in_lists', 'user_list_days_in_arrays']),
        count(DISTINCT (user_id, day)), 0
    FROM hits
    WHERE user_id IS NOT NULL AND day >= '2023-01-01'
    UNION ALL
    SELECT unnest(['host_array_days_in_lists', 'host_list_days_in_arrays']),
        count(DISTINCT (host, day)), 0
    FROM hits
    WHERE host IS NOT NULL AND day >= '2023-01-01'
)
SELECT * FROM checks
