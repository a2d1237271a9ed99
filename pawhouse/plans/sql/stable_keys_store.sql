WITH keyed AS (
  SELECT store_name, store_city, store_state, 0 AS batch FROM flat_sales WHERE store_name IS NOT NULL
  UNION ALL
  SELECT store_name, store_city, store_state, 1 AS batch FROM flat_sales_late WHERE store_name IS NOT NULL),
firsts AS (SELECT store_name, store_city, store_state, min(batch) AS batch FROM keyed GROUP BY store_name, store_city, store_state)
SELECT store_name, store_city, store_state, CAST(row_number() OVER (ORDER BY batch, store_name NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST) AS INTEGER) AS store_id,
  CASE WHEN batch = 0 THEN 'base' ELSE 'late' END AS first_batch
FROM firsts
