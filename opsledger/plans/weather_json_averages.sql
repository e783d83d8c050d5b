-- Means per record key over JSON readings already in Fahrenheit.
WITH decoded AS (
    SELECT msg_key AS station,
           coalesce(CAST(json_extract_string(msg_value, '$.temperature') AS DOUBLE), 0.0) AS temperature,
           coalesce(CAST(json_extract_string(msg_value, '$.humidity') AS DOUBLE), 0.0) AS humidity
    FROM weather_json
    WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
), totals AS (
    SELECT station, sum(temperature) AS temp_sum, sum(humidity) AS humidity_sum, CAST(count(*) AS BIGINT) AS n
    FROM decoded GROUP BY station
)
SELECT station, n, temp_sum / n AS avg_temp_f, humidity_sum / n AS avg_humidity,
       'Température Moyenne = ' || CASE WHEN isnan(temp_sum / n) THEN 'NaN' WHEN isinf(temp_sum / n) AND temp_sum / n > 0 THEN 'Infinity' WHEN isinf(temp_sum / n) THEN '-Infinity' ELSE CAST(CAST(round(CAST(CAST(temp_sum / n AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS VARCHAR) END || '°F, Humidité Moyenne = ' || CASE WHEN isnan(humidity_sum / n) THEN 'NaN' WHEN isinf(humidity_sum / n) AND humidity_sum / n > 0 THEN 'Infinity' WHEN isinf(humidity_sum / n) THEN '-Infinity' ELSE CAST(CAST(round(CAST(CAST(humidity_sum / n AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS VARCHAR) END || '%' AS value
FROM totals
