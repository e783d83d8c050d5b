-- Raw line count, before parsing.
SELECT CAST(count(*) AS BIGINT) AS total_ventes FROM sale_text
