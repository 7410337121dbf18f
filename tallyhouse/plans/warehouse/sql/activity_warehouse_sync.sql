-- What the runs of 2023-01-30 and 2023-02-02 leave in each period of the five activity tables.
WITH runs(run_date, previous) AS (
    VALUES (DATE '2023-01-30', DATE '2023-01-29'), (DATE '2023-02-02', DATE '2023-01-30')
),
hits AS (
    SELECT *, event_time::DATE AS day, greatest(event_time, loaded_at)::DATE <= previous AS known
    FROM web_events JOIN runs ON event_time::DATE <= run_date AND loaded_at::DATE <= run_date
),
entries AS (
    SELECT run_date, previous, table_name, id, list, day, bool_or(known) AS known
    FROM (
        SELECT hits.*, 'users_cumulated' AS table_name, user_id::TEXT AS id, '' AS list FROM hits
        UNION ALL
        SELECT hits.*, 'hosts_cumulated', host, '' FROM hits
        UNION ALL
        SELECT hits.*, 'user_devices_cumulated', user_id::TEXT, browser_type
        FROM hits JOIN devices ON hits.device_id = devices.device_id
    )
    WHERE id IS NOT NULL AND day >= '2022-12-31'
    GROUP BY ALL
),
snapshot_rows AS (
    SELECT run_date, table_name, period, bool_or(known AND period <= previous) AS was_stored,
        NOT bool_and(known) AS differs, count(*) AS total, NULL::BIGINT AS visitors
    FROM (SELECT *, unnest(generate_series(day, run_date, INTERVAL 1 DAY))::DATE AS period FROM entries)
    GROUP BY run_date, table_name, period, id
),
array_rows AS (
    SELECT run_date, table_name, date_trunc('month', day)::DATE AS period, bool_or(known),
        NOT bool_and(known AND last_day(day) <= previous), count(*),
        CASE WHEN table_name = 'host_array_metrics'
            THEN count(DISTINCT (day, user_id)) FILTER (user_id IS NOT NULL) END
    FROM (
        SELECT *, 'array_metrics' AS table_name, user_id::TEXT AS id FROM hits
        UNION ALL
        SELECT *, 'host_array_metrics', host FROM hits
    )
    WHERE id IS NOT NULL
    GROUP BY run_date, table_name, period, id
)
SELECT run_date, table_name, period, count(*) AS row_count,
    count(*) FILTER (NOT was_stored) AS inserted_rows,
    count(*) FILTER (was_stored AND differs) AS updated_rows,
    sum(total)::BIGINT AS total, sum(visitors)::BIGINT AS visitor_total
FROM (FROM snapshot_rows UNION ALL FROM array_rows)
GROUP BY ALL
