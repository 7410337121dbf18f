-- Each user's runs of consecutive active days.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS island
    FROM active
)
SELECT user_id, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS streak_days,
    (min(day) - lag(max(day)) OVER (PARTITION BY user_id ORDER BY island) - 1)::INT
        AS idle_days_before,
    max(day) = (SELECT max(day) FROM active) AS is_current
FROM islands
GROUP BY user_id, island
