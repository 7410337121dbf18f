-- Each user's daily hits as one array per month.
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
)
SELECT user_id, month_start, 'site_hits' AS metric_name, list(hits ORDER BY date) AS metric_array
FROM dense
GROUP BY user_id, month_start
