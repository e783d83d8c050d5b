-- Each lookup request answered with the user's latest count; 0 for unknown, empty or NULL users.
WITH decoded AS (
    SELECT user_key AS user_id, kpart, msg_offset,
           CASE WHEN octet_length(count_value) = 8 THEN
               CAST(CAST(CAST(('0x' || hex(count_value)) AS UBIGINT) AS HUGEINT)
                    - CASE WHEN CAST(('0x' || hex(count_value)) AS UBIGINT) >= CAST(9223372036854775808 AS UBIGINT)
                           THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT)
           END AS clicks
    FROM click_count_log
    WHERE user_key IS NOT NULL AND count_value IS NOT NULL
), latest AS (
    SELECT user_id, clicks, msg_offset
    FROM decoded
    WHERE clicks IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_offset DESC, kpart DESC) = 1
)
SELECT r.request_id, r.user_key,
       CASE WHEN r.user_key = '' THEN 0 ELSE coalesce(l.clicks, 0) END AS clicks
FROM lookup_requests r
LEFT JOIN latest l ON r.user_key = l.user_id
