-- Each hit once, whatever its deliveries.
SELECT DISTINCT user_id::TEXT AS user_id, device_id::TEXT AS device_id, host, event_time, url
FROM web_events
