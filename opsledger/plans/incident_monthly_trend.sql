-- Incidents per department and month, gaps filled with 0, beside the mean of the twelve months before.
WITH fields AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(',' || value, ',("[^"]*"|[^,]*)', 1),
               lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN substr(x, 2, length(x) - 2) ELSE x END
           ) AS f
    FROM incident_csv
    WHERE line_no <> 1 AND NOT regexp_full_match(value, '[ \t]*')
), typed AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(f[1] AS INTEGER) END AS id,
           nullif(lower(nfc_normalize(trim(f[4], ' '))), '') AS department,
           CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) END AS date
    FROM fields
), once AS (
    SELECT department, date_trunc('month', date) AS month
    FROM (
        SELECT *, id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1 AS counts FROM typed
    )
    WHERE counts AND date IS NOT NULL
), spans AS (
    SELECT department, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM once GROUP BY department
), monthly AS (
    SELECT s.department, CAST(s.month AS DATE) AS month, count(o.month) AS nb_incidents
    FROM spans s LEFT JOIN once o ON s.department IS NOT DISTINCT FROM o.department AND s.month = o.month
    GROUP BY s.department, s.month
)
SELECT department, month, nb_incidents,
       avg(nb_incidents) OVER (PARTITION BY department ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS avg_before
FROM monthly
