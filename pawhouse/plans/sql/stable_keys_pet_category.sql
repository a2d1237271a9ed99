WITH keyed AS (
  SELECT pet_category AS category_name, 0 AS batch FROM flat_sales WHERE pet_category IS NOT NULL
  UNION ALL
  SELECT pet_category AS category_name, 1 AS batch FROM flat_sales_late WHERE pet_category IS NOT NULL),
firsts AS (SELECT category_name, min(batch) AS batch FROM keyed GROUP BY category_name)
SELECT category_name, CAST(row_number() OVER (ORDER BY batch, category_name NULLS FIRST) AS INTEGER) AS pet_category_id,
  CASE WHEN batch = 0 THEN 'base' ELSE 'late' END AS first_batch
FROM firsts
