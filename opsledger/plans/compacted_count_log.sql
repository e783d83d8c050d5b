-- The changelog's records of its last seven days, and each user's last record before them.
WITH decoded AS (
    SELECT DISTINCT kpart, msg_offset, user_key, produced_at, CAST(CAST(('0x' || hex(count_value)) AS UBIGINT) AS HUGEINT) AS count
    FROM click_count_log
    WHERE user_key IS NOT NULL AND octet_length(count_value) = 8
), known AS (
    SELECT kpart, msg_offset, user_key,
           CAST(count - CASE WHEN count >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END AS BIGINT) AS clicks,
           produced_at, produced_at <= max(produced_at) OVER () - INTERVAL 168 HOUR AS in_snapshot
    FROM decoded
)
SELECT * FROM known
QUALIFY NOT in_snapshot OR row_number() OVER (PARTITION BY user_key, in_snapshot ORDER BY msg_offset DESC) = 1
