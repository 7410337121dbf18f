-- Each user's dates per browser on the last day, and what that day changed.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, browser_type, event_time::DATE AS day
    FROM web_events JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
)
SELECT user_id, DATE '2023-01-31' AS date, browser_type, list(day ORDER BY day) AS activity_dates,
    CASE WHEN user_id NOT IN (SELECT user_id FROM active WHERE day < '2023-01-31') THEN 'new_user'
        WHEN min(day) = '2023-01-31' THEN 'new_browser'
        WHEN max(day) = '2023-01-31' THEN 'extended'
        ELSE 'carried' END AS change
FROM active
GROUP BY user_id, browser_type
