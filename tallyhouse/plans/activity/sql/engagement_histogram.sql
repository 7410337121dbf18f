-- Users by their active days in the last 30 and the last 7.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
aged AS (
    SELECT *, DATE '2023-01-31' - day AS age FROM active
),
users AS (
    SELECT (count(*) FILTER (age BETWEEN 1 AND 30))::INT AS days_active_30,
        (count(*) FILTER (age BETWEEN 1 AND 7))::INT AS days_active_7,
        bool_or(age BETWEEN 8 AND 14) AS week_before
    FROM aged
    GROUP BY user_id
)
SELECT days_active_30, days_active_7, count(*) AS user_count,
    count(*) FILTER (week_before) AS active_week_before,
    count(*) / (SELECT count(*) FROM users) AS share
FROM users
GROUP BY days_active_30, days_active_7
