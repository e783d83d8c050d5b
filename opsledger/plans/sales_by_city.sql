-- Revenue per city.
WITH split_lines AS (
    SELECT line_id, file_name, line_no, value,
           string_split(rtrim(value, ' '), ' ') AS f
    FROM sale_text
), priced AS (
    SELECT *,
           CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+')
                THEN TRY_CAST(f[4] AS BIGINT) END AS p
    FROM split_lines
), checked AS (
    SELECT *,
           CASE WHEN value = '' THEN 'empty line'
                WHEN len(f) < 4 THEN 'fewer than four fields'
                WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') THEN 'price is not an integer'
                WHEN p IS NULL OR p NOT BETWEEN -2147483648 AND 2147483647 THEN 'price outside the 32-bit range'
           END AS reason
    FROM priced
), sales AS (
    SELECT line_id, file_name, f[1] AS date, f[2] AS ville, f[3] AS produit, CAST(p AS INTEGER) AS prix,
           CASE WHEN regexp_full_match(f[1], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(year(try_strptime(f[1], '%d/%m/%Y')) AS INTEGER) END AS annee
    FROM checked
    WHERE reason IS NULL
)
SELECT ville, CAST(sum(prix) AS BIGINT) AS total_prix FROM sales GROUP BY ville ORDER BY ville
