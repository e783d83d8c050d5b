-- Per topic partition: messages, valid readings, rejects and hot readings.
WITH split_msgs AS (
    SELECT record_id, kpart, msg_value,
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
), readings AS (
    SELECT record_id, kpart, f[1] AS station,
           CAST(regexp_replace(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) AS temperature,
           CAST(regexp_replace(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) AS humidity
    FROM checked
    WHERE reason IS NULL
), hot AS (
    SELECT record_id, station, temperature * 9 / 5 + 32 AS temperature, humidity
    FROM readings
    WHERE temperature > 30 AND NOT isnan(temperature)
), totals AS (
    SELECT station, sum(temperature) AS temp_sum, sum(humidity) AS humidity_sum, CAST(count(*) AS BIGINT) AS n
    FROM hot GROUP BY station
)
SELECT c.kpart,
       CAST(count(*) AS BIGINT) AS n_messages,
       CAST(count(*) FILTER (WHERE c.reason IS NULL) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE c.reason IS NOT NULL) AS BIGINT) AS n_rejected,
       CAST(count(r.record_id) FILTER (WHERE r.temperature > 30 AND NOT isnan(r.temperature)) AS BIGINT) AS n_hot
FROM checked c LEFT JOIN readings r USING (record_id)
GROUP BY c.kpart
