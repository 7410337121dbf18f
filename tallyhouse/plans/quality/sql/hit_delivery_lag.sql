-- How late each day's hits were delivered.
SELECT event_time::DATE AS date, count(*) AS hits,
    count(*) FILTER (loaded_at < event_time) AS from_the_future,
    count(*) FILTER (loaded_at > event_time + INTERVAL 1 HOUR) AS over_an_hour_late,
    count(*) FILTER (loaded_at::DATE > event_time::DATE) AS missed_by_daily_load,
    greatest(max(loaded_at)::DATE - date, 0)::INT AS days_until_complete
FROM web_events
WHERE event_time IS NOT NULL
GROUP BY date
