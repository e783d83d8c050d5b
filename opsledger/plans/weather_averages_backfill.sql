-- Hot-weather means per station and the published sentence.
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
SELECT station, n, temp_sum / n AS avg_temp_f, humidity_sum / n AS avg_humidity,
       'Température Moyenne = ' || CASE WHEN isnan(temp_sum / n) THEN 'NaN' WHEN isinf(temp_sum / n) AND temp_sum / n > 0 THEN 'Infinity' WHEN isinf(temp_sum / n) THEN '-Infinity' ELSE CAST(CAST(round(CAST(CAST(temp_sum / n AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS VARCHAR) END || '°F, Humidité Moyenne = ' || CASE WHEN isnan(humidity_sum / n) THEN 'NaN' WHEN isinf(humidity_sum / n) AND humidity_sum / n > 0 THEN 'Infinity' WHEN isinf(humidity_sum / n) THEN '-Infinity' ELSE CAST(CAST(round(CAST(CAST(humidity_sum / n AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS VARCHAR) END || '%' AS value
FROM totals
