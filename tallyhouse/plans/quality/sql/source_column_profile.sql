-- The nulls and the blank and padded texts of every raw column.
WITH profiles(table_name, column_name, counts) AS (
    SELECT 'actor_films', name, value
    FROM (UNPIVOT (
        SELECT [(typeof(max(COLUMNS(*))) = 'VARCHAR')::BIGINT, count(*), count(COLUMNS(*)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') = '', 1, NULL)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') NOT IN ('', COLUMNS(*)::TEXT), 1, NULL))]
        FROM actor_films) ON COLUMNS(*))
    UNION ALL
    SELECT 'games', name, value
    FROM (UNPIVOT (
        SELECT [(typeof(max(COLUMNS(*))) = 'VARCHAR')::BIGINT, count(*), count(COLUMNS(*)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') = '', 1, NULL)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') NOT IN ('', COLUMNS(*)::TEXT), 1, NULL))]
        FROM games) ON COLUMNS(*))
    UNION ALL
    SELECT 'game_details', name, value
    FROM (UNPIVOT (
        SELECT [(typeof(max(COLUMNS(*))) = 'VARCHAR')::BIGINT, count(*), count(COLUMNS(*)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') = '', 1, NULL)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') NOT IN ('', COLUMNS(*)::TEXT), 1, NULL))]
        FROM game_details) ON COLUMNS(*))
    UNION ALL
    SELECT 'teams', name, value
    FROM (UNPIVOT (
        SELECT [(typeof(max(COLUMNS(*))) = 'VARCHAR')::BIGINT, count(*), count(COLUMNS(*)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') = '', 1, NULL)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') NOT IN ('', COLUMNS(*)::TEXT), 1, NULL))]
        FROM teams) ON COLUMNS(*))
    UNION ALL
    SELECT 'web_events', name, value
    FROM (UNPIVOT (
        SELECT [(typeof(max(COLUMNS(*))) = 'VARCHAR')::BIGINT, count(*), count(COLUMNS(*)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') = '', 1, NULL)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') NOT IN ('', COLUMNS(*)::TEXT), 1, NULL))]
        FROM web_events) ON COLUMNS(*))
    UNION ALL
    SELECT 'devices', name, value
    FROM (UNPIVOT (
        SELECT [(typeof(max(COLUMNS(*))) = 'VARCHAR')::BIGINT, count(*), count(COLUMNS(*)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') = '', 1, NULL)),
            count(if(trim(COLUMNS(*)::TEXT, ' ') NOT IN ('', COLUMNS(*)::TEXT), 1, NULL))]
        FROM devices) ON COLUMNS(*))
)
SELECT table_name, column_name, counts[2] AS row_count, counts[2] - counts[3] AS null_count,
    if(counts[1] = 1, counts[4], NULL) AS blank_count,
    if(counts[1] = 1, counts[5], NULL) AS padded_count
FROM profiles
