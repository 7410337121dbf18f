-- The days on which a host's hits are far from those of the two weeks before.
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
),
scored AS (
    SELECT host_name, date, hits, avg(hits) OVER fortnight AS baseline,
        (hits - avg(hits) OVER fortnight) / greatest(stddev_pop(hits) OVER fortnight, 1) AS score
    FROM series
    WINDOW fortnight AS (
        PARTITION BY host_name ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER fortnight = 14
)
SELECT *, if(score > 0, 'spike', 'drop') AS kind
FROM scored
WHERE round(score, 6) NOT BETWEEN -2 AND 3
