-- Per station (first field as written): messages, valid readings, rejects, hot readings and hot share.
WITH split_msgs AS (
    SELECT record_id, msg_value, split_part(msg_value, ',', 1) AS station,
           string_split(regexp_replace(msg_value, ',+$', ''), ',') AS f
    FROM weather_msgs
), checked AS (
    SELECT *,
           CASE WHEN msg_value IS NULL THEN 'null message'
                WHEN len(f) < 3 THEN 'fewer than three fields'
                WHEN NOT regexp_full_match(f[2], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN 'temperature is not a number'
                WHEN NOT regexp_full_match(f[3], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN 'humidity is not a number'
           END AS reason
    FROM split_msgs
), typed AS (
    SELECT station, reason,
           CASE WHEN reason IS NULL THEN
               CAST(regexp_replace(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)
           END AS temperature
    FROM checked
), counted AS (
    SELECT station,
           CAST(count(*) AS BIGINT) AS n_messages,
           CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_valid,
           CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_rejected,
           CAST(count(*) FILTER (WHERE reason IS NULL AND temperature > 30 AND NOT isnan(temperature)) AS BIGINT) AS n_hot
    FROM typed
    GROUP BY station
)
SELECT *, CASE WHEN n_valid > 0 THEN n_hot / n_valid END AS hot_share
FROM counted
