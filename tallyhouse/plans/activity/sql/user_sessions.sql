-- Each user's hits cut into sessions at pauses of over 30 minutes.
WITH marked AS (
    SELECT user_id::TEXT AS user_id, event_time, host, device_id,
        (event_time <= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
            + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY user_id ORDER BY event_time))::INT
        AS session_number
    FROM marked
)
SELECT user_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS hits, count(DISTINCT host) AS host_count, count(DISTINCT device_id) AS device_count
FROM numbered
GROUP BY user_id, session_number
