-- The dated hits in the declared columns and types.
SELECT event_time::DATE AS event_time, host, user_id::TEXT AS user_id,
    device_id::TEXT AS device_id, 1::BIGINT AS hits
FROM web_events
WHERE event_time IS NOT NULL
