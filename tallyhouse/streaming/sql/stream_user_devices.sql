-- Each user's active dates per browser once all hits have arrived.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, browser_type, event_time::DATE AS day
    FROM web_events JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, browser_type, min(day) AS first_seen, list(day ORDER BY day) AS activity_dates
FROM active
GROUP BY user_id, browser_type
