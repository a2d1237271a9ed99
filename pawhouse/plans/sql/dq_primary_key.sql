SELECT table_name, source_file, id, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'flat_sales' AS table_name, source_file, id FROM flat_sales
  UNION ALL SELECT 'flat_sales_late', source_file, id FROM flat_sales_late) AS r
GROUP BY table_name, source_file, id HAVING count(*) > 1
