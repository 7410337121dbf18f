-- Distinct users in the 1, 7 and 30 days ending on each date.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM active
)
SELECT date, count(DISTINCT user_id) FILTER (day = date) AS daily_users,
    count(DISTINCT user_id) FILTER (day > date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    daily_users / nullif(monthly_users, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN date - 29 AND date
GROUP BY date
