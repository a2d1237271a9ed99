WITH files AS (SELECT source_file, CAST(row_number() OVER (ORDER BY source_file) AS INTEGER) + 1 AS batch
  FROM (SELECT DISTINCT source_file FROM flat_sales_late) AS f),
keyed AS (
  SELECT supplier_name, supplier_contact, 1 AS batch FROM flat_sales WHERE supplier_name IS NOT NULL
  UNION ALL
  SELECT l.supplier_name, l.supplier_contact, f.batch FROM flat_sales_late AS l JOIN files AS f ON l.source_file = f.source_file
  WHERE l.supplier_name IS NOT NULL),
firsts AS (SELECT supplier_name, supplier_contact, min(batch) AS batch FROM keyed GROUP BY supplier_name, supplier_contact)
SELECT supplier_name, supplier_contact,
  CAST(row_number() OVER (ORDER BY batch, supplier_name NULLS FIRST, supplier_contact NULLS FIRST) AS INTEGER) AS supplier_id,
  CAST(batch AS INTEGER) AS batch_number
FROM firsts
