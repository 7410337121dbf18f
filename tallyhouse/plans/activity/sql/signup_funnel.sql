-- Per host, the users who reach pricing, then sign-up, then welcome.
WITH views AS (
    SELECT host, user_id, event_time, split_part(url, '?', 1) AS page
    FROM web_events
    WHERE COLUMNS(['host', 'user_id', 'event_time', 'url']) IS NOT NULL
),
pricing AS (
    SELECT host, user_id, min(event_time) AS reached
    FROM views
    WHERE page = '/pricing'
    GROUP BY host, user_id
),
signup AS (
    SELECT host, user_id, min(event_time) AS reached
    FROM views JOIN pricing USING (host, user_id)
    WHERE page = '/signup' AND event_time > pricing.reached
    GROUP BY host, user_id
),
welcome AS (
    SELECT host, user_id, min(event_time) AS reached
    FROM views JOIN signup USING (host, user_id)
    WHERE page = '/welcome' AND event_time > signup.reached
    GROUP BY host, user_id
)
SELECT host AS host_name, count(*) AS pricing_users, count(signup.reached) AS signup_users,
    count(welcome.reached) AS welcome_users, welcome_users / pricing_users AS conversion
FROM pricing LEFT JOIN signup USING (host, user_id) LEFT JOIN welcome USING (host, user_id)
GROUP BY host
