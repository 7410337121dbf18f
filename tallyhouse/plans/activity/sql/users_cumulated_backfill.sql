-- Each user's active dates so far, on every day of the range.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
calendar AS (
    SELECT DATE '2022-12-31' + range::INT AS date FROM range(32)
)
SELECT user_id, list(day ORDER BY day) AS dates_active, date
FROM active JOIN calendar ON day <= date
GROUP BY user_id, date
