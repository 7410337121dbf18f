-- Each host's active dates so far, newest first, on every day of the range.
WITH active AS (
    SELECT DISTINCT host AS host_name, event_time::DATE AS day
    FROM web_events
    WHERE host IS NOT NULL AND event_time::DATE BETWEEN '2022-12-31' AND '2023-01-31'
),
calendar AS (
    SELECT DATE '2022-12-31' + range::INT AS date FROM range(32)
)
SELECT host_name, list(day ORDER BY day DESC) AS host_activity_datelist, date
FROM active JOIN calendar ON day <= date
GROUP BY host_name, date
