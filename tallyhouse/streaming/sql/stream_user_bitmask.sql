-- Each user's last 32 days as bits, as of the latest active day of anyone.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
aged AS (
    SELECT *, max(day) OVER () AS date, max(day) OVER () - day AS age FROM active
)
SELECT user_id, date, max(day) AS last_active,
    sum(if(age < 32, 2 ** (31 - age), 0))::BIGINT AS datelist_int,
    (count(*) FILTER (age < 32))::INT AS days_active
FROM aged
GROUP BY user_id, date
