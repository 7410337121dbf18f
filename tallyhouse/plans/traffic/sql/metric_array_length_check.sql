-- Monthly arrays by length, with and without leading zeros.
WITH daily AS (
    SELECT user_id, event_time::DATE AS date,
        count(*) AS hits
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT date_trunc('month', date)::DATE AS month_start, min(date) AS first_day,
        least(last_day(min(date)), (SELECT max(event_time)::DATE FROM web_events)) AS month_end
    FROM daily
    GROUP BY user_id, month_start
),
arrays AS (
    SELECT unnest(['padded', 'appended']) AS layout, month_start,
        (month_end - unnest([month_start, first_day]) + 1)::INT AS array_length
    FROM spans
)
SELECT layout, month_start, array_length, count(*) AS row_count,
    count(*) OVER (PARTITION BY layout, month_start) = 1 AS is_aligned
FROM arrays
GROUP BY layout, month_start, array_length
