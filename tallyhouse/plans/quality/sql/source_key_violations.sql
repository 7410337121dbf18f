-- The values of each intended key that repeat or contain a null.
WITH key_parts(check_name, parts) AS (
    SELECT 'actor_films', [actorid, filmid] FROM actor_films
    UNION ALL
    SELECT 'games', [game_date_est::TEXT, home_team_id::TEXT] FROM games
    UNION ALL
    SELECT 'game_details', [game_id, team_id, player_id]::TEXT[] FROM game_details
    UNION ALL
    SELECT 'teams', [team_id::TEXT] FROM teams
    UNION ALL
    SELECT 'devices', [device_id::TEXT] FROM devices
    UNION ALL
    SELECT 'fct_game_details', [game_date_est::TEXT, team_id::TEXT, player_id::TEXT]
    FROM (SELECT DISTINCT game_id, team_id, player_id FROM game_details) JOIN games USING (game_id)
)
SELECT check_name, array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_value,
    count(*) AS row_count, list_count(parts) < len(parts) AS has_null
FROM key_parts
GROUP BY check_name, parts
HAVING row_count > 1 OR has_null
