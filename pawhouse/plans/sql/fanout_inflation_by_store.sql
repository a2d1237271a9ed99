WITH dim_store_rows AS (SELECT store_name AS name, store_location AS address, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city, store_state ORDER BY source_file, id) AS rn FROM flat_sales WHERE store_name IS NOT NULL) AS t WHERE rn = 1),
dim_store AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS INTEGER) AS store_id, name, address, city, state, country, phone, email FROM dim_store_rows),
dim_supplier_rows AS (SELECT supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_contact ORDER BY source_file, id) AS rn FROM flat_sales WHERE supplier_name IS NOT NULL) AS t WHERE rn = 1),
dim_supplier AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, contact NULLS FIRST) AS INTEGER) AS supplier_id, name, contact, email, phone, address, city, country FROM dim_supplier_rows),
fact AS (SELECT f.sale_customer_id AS customer_id, f.sale_seller_id AS seller_id, f.sale_product_id AS product_id, s.store_id, p.supplier_id, CAST(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date) AS INTEGER) AS date_id, f.sale_quantity, f.sale_total_price
  FROM flat_sales AS f
  JOIN dim_store AS s ON f.store_name = s.name AND f.store_city = s.city AND f.store_state IS NOT DISTINCT FROM s.state
  JOIN dim_supplier AS p ON f.supplier_name = p.name AND f.supplier_contact = p.contact),
fact_blank AS (SELECT f.sale_customer_id AS customer_id, f.sale_seller_id AS seller_id, f.sale_product_id AS product_id, s.store_id, p.supplier_id, CAST(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date) AS INTEGER) AS date_id, f.sale_quantity, f.sale_total_price
  FROM flat_sales AS f
  JOIN dim_store AS s ON f.store_name = s.name AND f.store_city = s.city AND coalesce(f.store_state, '') = coalesce(s.state, '')
  JOIN dim_supplier AS p ON f.supplier_name = p.name AND f.supplier_contact = p.contact),
b AS (SELECT store_id, count(*) AS n, coalesce(sum(sale_total_price), 0) AS r FROM fact_blank GROUP BY store_id),
e AS (SELECT store_id, count(*) AS n, coalesce(sum(sale_total_price), 0) AS r FROM fact GROUP BY store_id)
SELECT b.store_id, CAST(b.n - coalesce(e.n, 0) AS BIGINT) AS extra_rows, CAST(b.r - coalesce(e.r, 0) AS DECIMAL(20,2)) AS extra_revenue
FROM b LEFT JOIN e ON b.store_id = e.store_id WHERE b.n - coalesce(e.n, 0) > 0
