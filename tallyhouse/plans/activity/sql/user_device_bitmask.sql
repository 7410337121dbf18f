-- The last 30 days of each user and browser as bits.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, browser_type, event_time::DATE AS day
    FROM web_events JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
aged AS (
    SELECT *, DATE '2023-01-31' - day AS age FROM active
)
SELECT user_id, browser_type, sum(if(age > 0, 2 ** (32 - age), 0))::BIGINT AS datelist_int,
    lpad(bin(datelist_int), 32, '0') AS bits, datelist_int > 0 AS dim_is_active
FROM aged
WHERE age <= 30
GROUP BY user_id, browser_type
