-- Incidents per department and year.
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
)
SELECT service, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS nb_incidents
FROM typed GROUP BY 1, 2
