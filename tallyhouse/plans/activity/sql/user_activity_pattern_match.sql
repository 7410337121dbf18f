-- The days that each user's last 30 days have in common with each pattern.
WITH active AS (
    SELECT DISTINCT user_id::TEXT AS user_id, DATE '2023-01-31' - event_time::DATE AS age
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time::DATE BETWEEN '2023-01-01' AND '2023-01-30'
),
patterns(pattern_name, digits) AS (
    VALUES ('custom', '01100000000000100001010000110000'),
        ('last_week', '11111110000000000000000000000000'),
        ('weekends', '01100000110000011000001100000100')
),
matches AS (
    SELECT user_id, pattern_name, digits, count(*) AS active_days,
        count(*) FILTER (digits[age] = '1')::INT AS matched_days,
        sum(2 ** (32 - age)) FILTER (digits[age] = '1')::BIGINT AS matched_int
    FROM active JOIN patterns ON age <= length(digits)
    GROUP BY ALL
)
SELECT user_id, pattern_name, lpad(bin(matched_int), 32, '0') AS matched_bits, matched_int,
    matched_days, matched_bits = digits AS on_all_days,
    matched_days = active_days AS on_no_other_day
FROM matches
WHERE matched_days > 0
