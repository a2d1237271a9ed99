SELECT source_file, id, CAST(row_number() OVER (ORDER BY source_file, id) AS BIGINT) AS row_key
FROM (SELECT DISTINCT source_file, id FROM flat_sales) AS p
