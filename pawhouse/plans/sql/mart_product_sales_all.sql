WITH dim_pet_category AS (SELECT CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS pet_category_id, category_name
  FROM (SELECT DISTINCT pet_category AS category_name FROM flat_sales WHERE pet_category IS NOT NULL) AS c),
dim_product_rows AS (SELECT sale_product_id AS product_id, product_name AS name, product_category AS category, product_price AS price, product_quantity AS quantity, product_weight AS weight, product_color AS color, product_size AS size, product_brand AS brand, product_material AS material, product_description AS description, product_rating AS rating, product_reviews AS reviews, product_release_date AS release_date, product_expiry_date AS expiry_date, pet_category AS category_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM flat_sales WHERE sale_product_id IS NOT NULL) AS t WHERE rn = 1),
dim_product AS (SELECT p.product_id, p.name, p.category, p.price, p.quantity, p.weight, p.color, p.size, p.brand, p.material, p.description, p.rating, p.reviews, p.release_date, p.expiry_date, c.pet_category_id
  FROM dim_product_rows AS p LEFT JOIN dim_pet_category AS c ON p.category_name = c.category_name),
dim_store_rows AS (SELECT store_name AS name, store_location AS address, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city, store_state ORDER BY source_file, id) AS rn FROM flat_sales WHERE store_name IS NOT NULL) AS t WHERE rn = 1),
dim_store AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS INTEGER) AS store_id, name, address, city, state, country, phone, email FROM dim_store_rows),
dim_supplier_rows AS (SELECT supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_contact ORDER BY source_file, id) AS rn FROM flat_sales WHERE supplier_name IS NOT NULL) AS t WHERE rn = 1),
dim_supplier AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, contact NULLS FIRST) AS INTEGER) AS supplier_id, name, contact, email, phone, address, city, country FROM dim_supplier_rows),
fact AS (SELECT f.sale_customer_id AS customer_id, f.sale_seller_id AS seller_id, f.sale_product_id AS product_id, s.store_id, p.supplier_id, CAST(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date) AS INTEGER) AS date_id, f.sale_quantity, f.sale_total_price
  FROM flat_sales AS f
  JOIN dim_store AS s ON f.store_name = s.name AND f.store_city = s.city AND f.store_state IS NOT DISTINCT FROM s.state
  JOIN dim_supplier AS p ON f.supplier_name = p.name AND f.supplier_contact = p.contact)
SELECT f.product_id, p.name AS product_name, p.category, p.rating, p.reviews, CAST(sum(f.sale_quantity) AS BIGINT) AS total_sales, CAST(sum(f.sale_total_price) AS DECIMAL(21,2)) AS total_revenue
FROM fact AS f JOIN dim_product AS p ON f.product_id = p.product_id
GROUP BY f.product_id, p.name, p.category, p.rating, p.reviews
