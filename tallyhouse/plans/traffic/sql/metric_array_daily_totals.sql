-- All users' hits on the first four days of each month, null for days still to come.
WITH daily AS (
    SELECT user_id, event_time::DATE AS date,
        count(*) AS hits
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT DISTINCT user_id, date_trunc('month', date)::DATE AS month_start,
        least(last_day(date), (SELECT max(event_time)::DATE FROM web_events)) AS month_end
    FROM daily
),
positions AS (
    SELECT *, unnest(generate_series(month_start, month_end, INTERVAL 1 DAY))::DATE AS date
    FROM months
),
dense AS (
    SELECT user_id, month_start, date, coalesce(hits, 0) AS hits
    FROM positions LEFT JOIN daily USING (user_id, date)
),
wanted AS (
    SELECT month_start + unnest([0, 1, 2, 3]) AS date
    FROM (SELECT DISTINCT month_start FROM months)
)
SELECT 'site_hits' AS metric_name, date, sum(hits)::BIGINT AS value
FROM wanted LEFT JOIN dense USING (date)
GROUP BY date
