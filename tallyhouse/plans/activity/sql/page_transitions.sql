-- Moves from each page to each next page within 30 minutes.
WITH views AS (
    SELECT DISTINCT user_id, event_time, split_part(url, '?', 1) AS page
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND url IS NOT NULL
),
moves AS (
    SELECT user_id, lag(page) OVER journey AS from_page, page AS to_page
    FROM views
    WINDOW journey AS (PARTITION BY user_id ORDER BY event_time, page)
    QUALIFY event_time <= lag(event_time) OVER journey + INTERVAL 30 MINUTE
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves
GROUP BY from_page, to_page
