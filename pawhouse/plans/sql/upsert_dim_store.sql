WITH stable_stores AS (WITH keyed AS (
  SELECT store_name, store_city, store_state, 0 AS batch FROM flat_sales WHERE store_name IS NOT NULL
  UNION ALL
  SELECT store_name, store_city, store_state, 1 AS batch FROM flat_sales_late WHERE store_name IS NOT NULL),
firsts AS (SELECT store_name, store_city, store_state, min(batch) AS batch FROM keyed GROUP BY store_name, store_city, store_state)
SELECT store_name AS name, store_city AS city, store_state AS state, CAST(row_number() OVER (ORDER BY batch, store_name NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST) AS INTEGER) AS store_id,
  CASE WHEN batch = 0 THEN 'base' ELSE 'late' END AS first_batch
FROM firsts),
t_store AS (SELECT i.store_id, r.* FROM (SELECT store_name AS name, store_location AS address, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city, store_state ORDER BY source_file, id) AS rn FROM flat_sales WHERE store_name IS NOT NULL) AS t WHERE rn = 1) AS r JOIN stable_stores AS i ON r.name = i.name AND r.city IS NOT DISTINCT FROM i.city AND r.state IS NOT DISTINCT FROM i.state),
s_store AS (SELECT i.store_id, r.* FROM (SELECT store_name AS name, store_location AS address, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city, store_state ORDER BY source_file, id) AS rn FROM flat_sales_late WHERE store_name IS NOT NULL) AS t WHERE rn = 1) AS r JOIN stable_stores AS i ON r.name = i.name AND r.city IS NOT DISTINCT FROM i.city AND r.state IS NOT DISTINCT FROM i.state)
SELECT store_id, name, address, city, state, country, phone, email FROM t_store WHERE store_id NOT IN (SELECT store_id FROM s_store)
UNION ALL SELECT store_id, name, address, city, state, country, phone, email FROM s_store
