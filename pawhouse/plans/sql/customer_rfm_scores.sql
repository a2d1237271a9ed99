WITH stable_stores AS (WITH keyed AS (
  SELECT store_name, store_city, store_state, 0 AS batch FROM flat_sales WHERE store_name IS NOT NULL
  UNION ALL
  SELECT store_name, store_city, store_state, 1 AS batch FROM flat_sales_late WHERE store_name IS NOT NULL),
firsts AS (SELECT store_name, store_city, store_state, min(batch) AS batch FROM keyed GROUP BY store_name, store_city, store_state)
SELECT store_name AS name, store_city AS city, store_state AS state, CAST(row_number() OVER (ORDER BY batch, store_name NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST) AS INTEGER) AS store_id,
  CASE WHEN batch = 0 THEN 'base' ELSE 'late' END AS first_batch
FROM firsts),
stable_suppliers AS (WITH keyed AS (
  SELECT supplier_name, supplier_contact, 0 AS batch FROM flat_sales WHERE supplier_name IS NOT NULL
  UNION ALL
  SELECT supplier_name, supplier_contact, 1 AS batch FROM flat_sales_late WHERE supplier_name IS NOT NULL),
firsts AS (SELECT supplier_name, supplier_contact, min(batch) AS batch FROM keyed GROUP BY supplier_name, supplier_contact)
SELECT supplier_name AS name, supplier_contact AS contact, CAST(row_number() OVER (ORDER BY batch, supplier_name NULLS FIRST, supplier_contact NULLS FIRST) AS INTEGER) AS supplier_id,
  CASE WHEN batch = 0 THEN 'base' ELSE 'late' END AS first_batch
FROM firsts),
fact_b AS (SELECT f.sale_customer_id AS customer_id, f.sale_seller_id AS seller_id, f.sale_product_id AS product_id, s.store_id, p.supplier_id, CAST(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date) AS INTEGER) AS date_id, f.sale_quantity, f.sale_total_price
  FROM flat_sales AS f
  JOIN stable_stores AS s ON f.store_name = s.name AND f.store_city = s.city AND f.store_state IS NOT DISTINCT FROM s.state
  JOIN stable_suppliers AS p ON f.supplier_name = p.name AND f.supplier_contact = p.contact),
fact_l AS (SELECT f.sale_customer_id AS customer_id, f.sale_seller_id AS seller_id, f.sale_product_id AS product_id, s.store_id, p.supplier_id, CAST(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date) AS INTEGER) AS date_id, f.sale_quantity, f.sale_total_price
  FROM flat_sales_late AS f
  JOIN stable_stores AS s ON f.store_name = s.name AND f.store_city = s.city AND f.store_state IS NOT DISTINCT FROM s.state
  JOIN stable_suppliers AS p ON f.supplier_name = p.name AND f.supplier_contact = p.contact),
counts AS (SELECT customer_id, seller_id, product_id, store_id, supplier_id, date_id, sale_quantity, sale_total_price, sum(b) AS nb, sum(l) AS nl FROM (SELECT *, 1 AS b, 0 AS l FROM fact_b UNION ALL SELECT *, 0, 1 FROM fact_l) AS u GROUP BY ALL),
fact AS (SELECT customer_id, seller_id, product_id, store_id, supplier_id, date_id, sale_quantity, sale_total_price FROM counts, range(CAST(greatest(nb, nl) AS BIGINT))),
customers AS (SELECT customer_id, strptime(CAST(max(date_id) AS VARCHAR), '%Y%m%d')::DATE AS last_sale, count(DISTINCT date_id) AS sale_days,
    CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20,2)) AS revenue
  FROM fact WHERE customer_id IS NOT NULL AND date_id IS NOT NULL GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY sale_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM customers
