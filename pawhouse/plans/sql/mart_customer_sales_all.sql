WITH dim_pet_breed AS (SELECT CAST(row_number() OVER (ORDER BY breed_name) AS INTEGER) AS pet_breed_id, breed_name
  FROM (SELECT DISTINCT customer_pet_breed AS breed_name FROM flat_sales WHERE customer_pet_breed IS NOT NULL) AS b),
dim_customer_rows AS (SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS breed_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn FROM flat_sales WHERE sale_customer_id IS NOT NULL) AS t WHERE rn = 1),
dim_customer AS (SELECT c.customer_id, c.first_name, c.last_name, c.age, c.email, c.country, c.postal_code, c.pet_type, c.pet_name, b.pet_breed_id
  FROM dim_customer_rows AS c LEFT JOIN dim_pet_breed AS b ON c.breed_name = b.breed_name),
dim_store_rows AS (SELECT store_name AS name, store_location AS address, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city, store_state ORDER BY source_file, id) AS rn FROM flat_sales WHERE store_name IS NOT NULL) AS t WHERE rn = 1),
dim_store AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS INTEGER) AS store_id, name, address, city, state, country, phone, email FROM dim_store_rows),
dim_supplier_rows AS (SELECT supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_contact ORDER BY source_file, id) AS rn FROM flat_sales WHERE supplier_name IS NOT NULL) AS t WHERE rn = 1),
dim_supplier AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, contact NULLS FIRST) AS INTEGER) AS supplier_id, name, contact, email, phone, address, city, country FROM dim_supplier_rows),
fact AS (SELECT f.sale_customer_id AS customer_id, f.sale_seller_id AS seller_id, f.sale_product_id AS product_id, s.store_id, p.supplier_id, CAST(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date) AS INTEGER) AS date_id, f.sale_quantity, f.sale_total_price
  FROM flat_sales AS f
  JOIN dim_store AS s ON f.store_name = s.name AND f.store_city = s.city AND f.store_state IS NOT DISTINCT FROM s.state
  JOIN dim_supplier AS p ON f.supplier_name = p.name AND f.supplier_contact = p.contact)
SELECT f.customer_id, c.first_name, c.last_name, c.country, CAST(sum(f.sale_total_price) AS DECIMAL(21,2)) AS total_spent, CASE WHEN (count(f.sale_total_price)) > 0 THEN CAST(CAST(sign(CAST((sum(f.sale_total_price)) * 100 AS HUGEINT)) * ((2 * ((2 * abs(CAST((sum(f.sale_total_price)) * 100 AS HUGEINT)) * 10000 + (count(f.sale_total_price))) // (2 * (count(f.sale_total_price)))) + 10000) // 20000) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(11,2)) END AS avg_check
FROM fact AS f JOIN dim_customer AS c ON f.customer_id = c.customer_id
GROUP BY f.customer_id, c.first_name, c.last_name, c.country
