-- The smallest user and the numbers of users and devices of each user's cluster.
WITH RECURSIVE used AS (
    SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL
),
sharing AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM used a JOIN used b USING (device_id)
),
labels(user_id, label) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM used
    UNION ALL
    SELECT other, min(sender.label)
    FROM labels sender
    JOIN sharing USING (user_id)
    JOIN recurring.labels receiver ON receiver.user_id = other
    WHERE sender.label < receiver.label
    GROUP BY other
),
clusters AS (
    SELECT label, count(DISTINCT user_id) AS cluster_users,
        count(DISTINCT device_id) AS cluster_devices
    FROM labels JOIN used USING (user_id)
    GROUP BY label
)
SELECT user_id::TEXT AS user_id, label::TEXT AS cluster_id, cluster_users, cluster_devices
FROM labels JOIN clusters USING (label)
