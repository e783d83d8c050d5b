-- Clicks counted anew beside the published counts, and how often the published count fell.
WITH counted AS (
    SELECT user_key AS user_id, count(*) AS clicks
    FROM click_msgs WHERE user_key IS NOT NULL AND msg_value IS NOT NULL GROUP BY user_key
), log AS (
    SELECT DISTINCT user_key AS user_id, kpart, msg_offset,
           CAST(CAST(('0x' || hex(count_value)) AS UBIGINT) AS HUGEINT) AS unsigned_count
    FROM click_count_log
    WHERE user_key IS NOT NULL AND octet_length(count_value) = 8
), signed AS (
    SELECT user_id, msg_offset,
           CAST(unsigned_count - CASE WHEN unsigned_count >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END AS BIGINT) AS clicks
    FROM log
), steps AS (
    SELECT *, clicks < lag(clicks) OVER (PARTITION BY user_id ORDER BY msg_offset) AS fell FROM signed
), published AS (
    SELECT user_id, arg_max(clicks, msg_offset) AS published, count(*) FILTER (WHERE fell) AS resets
    FROM steps GROUP BY user_id
)
SELECT user_id, coalesce(clicks, 0) AS counted, published, coalesce(clicks, 0) - coalesce(published, 0) AS difference,
       coalesce(resets, 0) AS resets
FROM counted FULL JOIN published USING (user_id)
