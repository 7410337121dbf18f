-- On every day of the range, when each user first used each of their browsers.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, browser_type, event_time::DATE AS day
    FROM web_events JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
calendar AS (
    SELECT DATE '2022-12-31' + range::INT AS date FROM range(32)
)
SELECT user_id, date, browser_type, min(day) AS first_seen
FROM active JOIN calendar ON day <= date
GROUP BY ALL
