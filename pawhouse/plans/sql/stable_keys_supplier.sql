WITH keyed AS (
  SELECT supplier_name, supplier_contact, 0 AS batch FROM flat_sales WHERE supplier_name IS NOT NULL
  UNION ALL
  SELECT supplier_name, supplier_contact, 1 AS batch FROM flat_sales_late WHERE supplier_name IS NOT NULL),
firsts AS (SELECT supplier_name, supplier_contact, min(batch) AS batch FROM keyed GROUP BY supplier_name, supplier_contact)
SELECT supplier_name, supplier_contact, CAST(row_number() OVER (ORDER BY batch, supplier_name NULLS FIRST, supplier_contact NULLS FIRST) AS INTEGER) AS supplier_id,
  CASE WHEN batch = 0 THEN 'base' ELSE 'late' END AS first_batch
FROM firsts
