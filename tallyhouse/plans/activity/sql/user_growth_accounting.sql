-- Each day's known users by whether they were active on it and the day before.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM active
),
known AS (
    SELECT date, min(day) = date AS is_new, bool_or(day = date) AS today,
        bool_or(day = date - 1) AS yesterday
    FROM calendar JOIN active ON day <= date
    GROUP BY date, user_id
)
SELECT date, count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (today AND yesterday) AS retained_users,
    count(*) FILTER (today AND NOT yesterday AND NOT is_new) AS resurrected_users,
    count(*) FILTER (yesterday AND NOT today) AS churned_users,
    count(*) FILTER (NOT yesterday AND NOT today) AS stale_users
FROM known
GROUP BY date
