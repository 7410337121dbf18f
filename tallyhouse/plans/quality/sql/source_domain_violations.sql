-- Values outside their domain and nulls in required columns.
WITH findings(table_name, column_name, bad_value) AS (
    SELECT 'game_details', 'start_position', start_position
    FROM game_details
    WHERE start_position NOT IN ('G', 'F', 'C')
    UNION ALL
    SELECT 'games', 'home_team_wins', home_team_wins::TEXT
    FROM games
    WHERE home_team_wins NOT IN (0, 1)
    UNION ALL
    SELECT 'actor_films', 'film_year', NULL FROM actor_films WHERE film_year IS NULL
    UNION ALL
    SELECT 'games', 'season', NULL FROM games WHERE season IS NULL
    UNION ALL
    SELECT 'games', 'home_team_id', NULL FROM games WHERE home_team_id IS NULL
    UNION ALL
    SELECT 'games', 'visitor_team_id', NULL FROM games WHERE visitor_team_id IS NULL
    UNION ALL
    SELECT 'games', 'home_team_wins', NULL FROM games WHERE home_team_wins IS NULL
    UNION ALL
    SELECT 'game_details', 'player_name', NULL FROM game_details WHERE player_name IS NULL
    UNION ALL
    SELECT 'web_events', 'host', NULL FROM web_events WHERE host IS NULL
    UNION ALL
    SELECT 'web_events', 'event_time', NULL FROM web_events WHERE event_time IS NULL
)
SELECT table_name, column_name, if(bad_value IS NULL, 'required', 'domain') AS rule,
    coalesce(bad_value, '<null>') AS bad_value, count(*) AS row_count
FROM findings
GROUP BY table_name, column_name, findings.bad_value
