-- The users of each weekly cohort who are active in each later week.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
users AS (
    SELECT list(DISTINCT date_trunc('week', day)::DATE) AS weeks, list_min(weeks) AS cohort_week
    FROM active
    GROUP BY user_id
),
offsets AS (
    SELECT *, unnest(range(((SELECT max(day) FROM active) - cohort_week) // 7 + 1))::INT
        AS week_offset
    FROM users
)
SELECT cohort_week, week_offset, count(*) AS cohort_size,
    count(*) FILTER (list_contains(weeks, cohort_week + 7 * week_offset)) AS active_users,
    active_users / cohort_size AS retention
FROM offsets
GROUP BY cohort_week, week_offset
