-- The ids that point to no row.
WITH dangling(table_name, column_name, missing_id) AS (
    SELECT 'game_details', 'game_id', source.game_id::TEXT
    FROM game_details source ANTI JOIN games ON games.game_id = source.game_id
    UNION ALL
    SELECT 'game_details', 'team_id', source.team_id::TEXT
    FROM game_details source ANTI JOIN teams ON teams.team_id = source.team_id
    UNION ALL
    SELECT 'games', 'home_team_id', source.home_team_id::TEXT
    FROM games source ANTI JOIN teams ON teams.team_id = source.home_team_id
    UNION ALL
    SELECT 'games', 'visitor_team_id', source.visitor_team_id::TEXT
    FROM games source ANTI JOIN teams ON teams.team_id = source.visitor_team_id
    UNION ALL
    SELECT 'web_events', 'device_id', source.device_id::TEXT
    FROM web_events source ANTI JOIN devices ON devices.device_id = source.device_id
)
SELECT *, count(*) AS row_count
FROM dangling
WHERE missing_id IS NOT NULL
GROUP BY ALL
