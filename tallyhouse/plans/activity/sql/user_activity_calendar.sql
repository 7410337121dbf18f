-- Each user's activity and bit weight on each day of January.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
aged AS (
    SELECT *, DATE '2023-01-31' - day AS age FROM active
),
days AS (
    SELECT user_id, list(age) AS ages, unnest(range(31))::INT AS back FROM aged GROUP BY user_id
)
SELECT user_id, DATE '2023-01-31' - back AS series_date, list_contains(ages, back) AS is_active,
    back AS age, is_active::BIGINT << (32 - back) AS placeholder_int_value
FROM days
