WITH allrows AS (SELECT source_file, id FROM flat_sales UNION ALL SELECT source_file, id FROM flat_sales_late)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
  CAST(count(*) - count(DISTINCT id) AS BIGINT) AS extra_copies
FROM allrows GROUP BY source_file
