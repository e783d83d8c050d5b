-- Column names of the header and the type inferred from all non-NULL values.
WITH records AS (
    SELECT line_id, file_name, line_no, value,
           list_transform(
               regexp_extract_all(',' || value, ',("[^"]*"|[^,]*)', 1),
               lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN substr(x, 2, length(x) - 2) ELSE x END
           ) AS raw_fields
    FROM incident_csv
    WHERE line_no <> 1 AND NOT regexp_full_match(value, '[ \t]*')
), named AS (
    SELECT line_id, file_name, line_no, value, len(raw_fields) AS n_fields,
           nullif(raw_fields[1], '') AS f_id, nullif(raw_fields[2], '') AS titre,
           nullif(raw_fields[3], '') AS description, nullif(raw_fields[4], '') AS service,
           nullif(raw_fields[5], '') AS f_date
    FROM records
), typed AS (
    SELECT line_id, file_name, line_no, value, n_fields, f_id, f_date,
           CASE WHEN regexp_full_match(f_id, '[+-]?[0-9]+') AND TRY_CAST(f_id AS BIGINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(f_id AS INTEGER) END AS Id,
           titre, description, service,
           CASE WHEN regexp_full_match(f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f_date, '%Y-%m-%d') AS DATE) END AS date
    FROM named
), cols AS (
    SELECT 1 AS position, 'Id' AS column_name, f_id AS v FROM typed
    UNION ALL SELECT 2, 'titre', titre FROM typed
    UNION ALL SELECT 3, 'description', description FROM typed
    UNION ALL SELECT 4, 'service', service FROM typed
    UNION ALL SELECT 5, 'date', f_date FROM typed
), checks AS (
    SELECT position, column_name,
           count(v) AS n,
           count(v) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+')
                                      AND coalesce(TRY_CAST(v AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))) AS not_int,
           count(v) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS not_bigint,
           count(v) FILTER (WHERE NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double,
           count(v) FILTER (WHERE NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                      AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)) AS not_date
    FROM cols GROUP BY position, column_name
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN n = 0 THEN 'string' WHEN not_int = 0 THEN 'int' WHEN not_bigint = 0 THEN 'bigint'
            WHEN not_double = 0 THEN 'double' WHEN not_date = 0 THEN 'date' ELSE 'string' END AS data_type
FROM checks ORDER BY position
