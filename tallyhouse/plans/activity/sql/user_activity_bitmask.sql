-- Each user's last 30 days as bits.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
aged AS (
    SELECT *, DATE '2023-01-31' - day AS age FROM active
)
SELECT user_id, sum(if(age BETWEEN 1 AND 30, 2 ** (32 - age), 0))::BIGINT AS datelist_int,
    lpad(bin(datelist_int), 32, '0') AS bits, datelist_int > 0 AS dim_is_active,
    sum(if(age <= 30, 2 ** (31 - age), 0))::BIGINT AS datelist_int_with_today
FROM aged
GROUP BY user_id
