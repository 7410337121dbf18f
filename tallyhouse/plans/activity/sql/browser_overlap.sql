-- The users that each two browsers share.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, browser_type, event_time::DATE AS day
    FROM web_events JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
audiences AS (
    SELECT browser_type, count(DISTINCT user_id) AS users FROM active GROUP BY browser_type
),
shared AS (
    SELECT a.browser_type AS browser_a, b.browser_type AS browser_b,
        count(DISTINCT user_id) AS shared_users,
        count(DISTINCT user_id) FILTER (a.day = b.day) AS same_day_users
    FROM active a JOIN active b USING (user_id)
    WHERE a.browser_type < b.browser_type
    GROUP BY ALL
)
SELECT browser_a, browser_b, a.users AS users_a, b.users AS users_b, shared_users, same_day_users,
    shared_users / (a.users + b.users - shared_users) AS overlap
FROM shared
JOIN audiences a ON a.browser_type = browser_a
JOIN audiences b ON b.browser_type = browser_b
