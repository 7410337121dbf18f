-- The day-by-day sums of all hosts' arrays.
WITH daily AS (
    SELECT host AS host_name, event_time::DATE AS date,
        count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT DISTINCT host_name, date_trunc('month', date)::DATE AS month_start,
        least(last_day(date), (SELECT max(event_time)::DATE FROM web_events)) AS month_end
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
),
sums AS (
    SELECT month_start, date, count(*) AS hosts,
        unnest(['site_hits', 'unique_visitors']) AS metric_name,
        unnest([sum(hits), sum(visitors)])::BIGINT AS total
    FROM dense
    GROUP BY month_start, date
)
SELECT metric_name, month_start, list(total ORDER BY date) AS summed_array, max(hosts) AS host_count
FROM sums
GROUP BY metric_name, month_start
