-- Keyed click records: key the user id, value the user id followed by ':click'.
SELECT record_id, user_key AS key, user_key || ':click' AS value
FROM click_msgs
WHERE user_key IS NOT NULL
