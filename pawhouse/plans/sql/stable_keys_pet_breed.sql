WITH keyed AS (
  SELECT customer_pet_breed AS breed_name, 0 AS batch FROM flat_sales WHERE customer_pet_breed IS NOT NULL
  UNION ALL
  SELECT customer_pet_breed AS breed_name, 1 AS batch FROM flat_sales_late WHERE customer_pet_breed IS NOT NULL),
firsts AS (SELECT breed_name, min(batch) AS batch FROM keyed GROUP BY breed_name)
SELECT breed_name, CAST(row_number() OVER (ORDER BY batch, breed_name NULLS FIRST) AS INTEGER) AS pet_breed_id,
  CASE WHEN batch = 0 THEN 'base' ELSE 'late' END AS first_batch
FROM firsts
