-- The counts of each host day with late hits, without and with them.
WITH judged AS (
    SELECT host AS host_name, user_id, event_time::DATE AS date, loaded_at::DATE > date AS late
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
)
SELECT host_name, date, count(*) FILTER (NOT late) AS stored_hits,
    count(DISTINCT user_id) FILTER (NOT late) AS stored_visitors,
    count(*) AS repaired_hits, count(DISTINCT user_id) AS repaired_visitors
FROM judged
GROUP BY host_name, date
HAVING bool_or(late)
