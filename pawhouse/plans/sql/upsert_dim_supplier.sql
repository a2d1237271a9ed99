WITH stable_suppliers AS (WITH keyed AS (
  SELECT supplier_name, supplier_contact, 0 AS batch FROM flat_sales WHERE supplier_name IS NOT NULL
  UNION ALL
  SELECT supplier_name, supplier_contact, 1 AS batch FROM flat_sales_late WHERE supplier_name IS NOT NULL),
firsts AS (SELECT supplier_name, supplier_contact, min(batch) AS batch FROM keyed GROUP BY supplier_name, supplier_contact)
SELECT supplier_name AS name, supplier_contact AS contact, CAST(row_number() OVER (ORDER BY batch, supplier_name NULLS FIRST, supplier_contact NULLS FIRST) AS INTEGER) AS supplier_id,
  CASE WHEN batch = 0 THEN 'base' ELSE 'late' END AS first_batch
FROM firsts),
t_supplier AS (SELECT i.supplier_id, r.* FROM (SELECT supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_contact ORDER BY source_file, id) AS rn FROM flat_sales WHERE supplier_name IS NOT NULL) AS t WHERE rn = 1) AS r JOIN stable_suppliers AS i ON r.name = i.name AND r.contact IS NOT DISTINCT FROM i.contact),
s_supplier AS (SELECT i.supplier_id, r.* FROM (SELECT supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_contact ORDER BY source_file, id) AS rn FROM flat_sales_late WHERE supplier_name IS NOT NULL) AS t WHERE rn = 1) AS r JOIN stable_suppliers AS i ON r.name = i.name AND r.contact IS NOT DISTINCT FROM i.contact)
SELECT supplier_id, name, contact, email, phone, address, city, country FROM t_supplier WHERE supplier_id NOT IN (SELECT supplier_id FROM s_supplier)
UNION ALL SELECT supplier_id, name, contact, email, phone, address, city, country FROM s_supplier
