-- Hits per host and hour, with those delivered over a day after the hour counted apart.
WITH judged AS (
    SELECT host AS host_name, user_id, date_trunc('hour', event_time) AS hour_start,
        loaded_at > hour_start + INTERVAL 25 HOUR AS late
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
)
SELECT host_name, hour_start, count(*) FILTER (NOT late) AS hits,
    count(*) FILTER (NOT late AND user_id IS NULL) AS anonymous_hits,
    count(*) FILTER (late) AS late_hits
FROM judged
GROUP BY host_name, hour_start
