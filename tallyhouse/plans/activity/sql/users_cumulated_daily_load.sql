-- Each user's active dates as of the last day, oldest first.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
)
SELECT user_id, list(day ORDER BY day) AS dates_active, DATE '2023-01-31' AS date
FROM active
GROUP BY user_id
