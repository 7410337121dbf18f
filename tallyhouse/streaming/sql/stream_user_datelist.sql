-- Each user's active dates once all hits have arrived.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, list(day ORDER BY day) AS dates_active, (SELECT max(day) FROM active) AS date
FROM active
GROUP BY user_id
