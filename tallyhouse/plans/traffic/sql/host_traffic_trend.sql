-- Each host's daily series with running figures.
WITH daily AS (
    SELECT host AS host_name, event_time::DATE AS date,
        count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT host_name,
        unnest(generate_series(
            min(date), (SELECT max(event_time)::DATE FROM web_events), INTERVAL 1 DAY
        ))::DATE AS date
    FROM daily
    GROUP BY host_name
),
series AS (
    SELECT host_name, date, coalesce(hits, 0) AS hits, coalesce(visitors, 0) AS unique_visitors
    FROM days LEFT JOIN daily USING (host_name, date)
)
SELECT *,
    (sum(hits) OVER (PARTITION BY host_name, last_day(date) ORDER BY date))::BIGINT
        AS month_to_date_hits,
    avg(hits) OVER (by_day ROWS 6 PRECEDING) AS moving_average,
    hits / nullif(lag(hits, 7) OVER by_day, 0) AS week_ratio
FROM series
WINDOW by_day AS (PARTITION BY host_name ORDER BY date)
