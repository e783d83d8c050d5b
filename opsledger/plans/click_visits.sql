-- Visits of every user: clicks with at most 30 minutes between one and the next.
WITH clicks AS (
    SELECT user_key AS user_id, produced_at AS clicked_at,
           coalesce(produced_at - lag(produced_at) OVER w > INTERVAL 30 MINUTE, true) AS begins
    FROM click_msgs
    WHERE user_key IS NOT NULL AND msg_value IS NOT NULL
    WINDOW w AS (PARTITION BY user_key ORDER BY produced_at)
), numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY clicked_at) AS visit
    FROM clicks
)
SELECT user_id, min(clicked_at) AS started_at, max(clicked_at) AS ended_at, count(*) AS clicks
FROM numbered GROUP BY user_id, visit
