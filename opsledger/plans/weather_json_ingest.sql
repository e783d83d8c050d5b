-- JSON weather records decoded; missing numbers are 0.0.
SELECT record_id,
       json_extract_string(msg_value, '$.station') AS station,
       CASE WHEN msg_value IS NOT NULL THEN coalesce(CAST(json_extract_string(msg_value, '$.temperature') AS DOUBLE), 0.0) END AS temperature,
       CASE WHEN msg_value IS NOT NULL THEN coalesce(CAST(json_extract_string(msg_value, '$.humidity') AS DOUBLE), 0.0) END AS humidity
FROM weather_json
