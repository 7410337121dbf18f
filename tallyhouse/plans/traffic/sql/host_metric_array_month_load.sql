-- Each host's daily hits and visitors in January.
WITH daily AS (
    SELECT host AS host_name, event_time::DATE AS date,
        count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM web_events
    WHERE host IS NOT NULL AND event_time::DATE BETWEEN '2023-01-01' AND '2023-01-31'
    GROUP BY ALL
),
months AS (
    SELECT DISTINCT host_name, date_trunc('month', date)::DATE AS month_start,
        least(last_day(date), DATE '2023-01-31') AS month_end
    FROM daily
),
positions AS (
    SELECT *, unnest(generate_series(month_start, month_end, INTERVAL 1 DAY))::DATE AS date
    FROM months
),
dense AS (
    SELECT host_name, month_start, date, coalesce(hits, 0) AS hits,
        coalesce(visitors, 0) AS visitors
    FROM positions LEFT JOIN daily USING (host_name, date)
)
SELECT host_name, month_start, 'site_hits' AS metric_name_hits,
    list(hits ORDER BY date) AS metric_array_hit, 'unique_visitors' AS metric_name_unique_visitors,
    list(visitors ORDER BY date) AS metric_array_unique_visitors
FROM dense
GROUP BY host_name, month_start
