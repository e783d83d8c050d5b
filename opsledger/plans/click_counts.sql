-- Clicks per user over the whole click topic: every record with a user key and a value counts.
SELECT user_key AS user_id, CAST(count(*) AS BIGINT) AS clicks
FROM click_msgs
WHERE user_key IS NOT NULL AND msg_value IS NOT NULL
GROUP BY user_key
