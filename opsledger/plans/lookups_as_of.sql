-- Each lookup request with the click count that was published when it was asked.
WITH log AS (
    SELECT user_key, msg_offset, produced_at,
           CAST(CAST(('0x' || hex(count_value)) AS UBIGINT) AS HUGEINT) AS unsigned_count
    FROM click_count_log
    WHERE user_key IS NOT NULL AND octet_length(count_value) = 8
), signed AS (
    SELECT user_key, msg_offset, produced_at,
           CAST(unsigned_count - CASE WHEN unsigned_count >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END AS BIGINT) AS clicks
    FROM log
)
SELECT r.request_id, r.user_key, r.requested_at, coalesce(arg_max(s.clicks, s.msg_offset), 0) AS clicks
FROM lookup_requests r
LEFT JOIN signed s ON s.user_key = r.user_key AND r.user_key <> '' AND s.produced_at <= r.requested_at
GROUP BY r.request_id, r.user_key, r.requested_at
