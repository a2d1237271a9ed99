WITH stable_cats AS (
  SELECT category_name, CAST(row_number() OVER (ORDER BY batch, category_name) AS INTEGER) AS pet_category_id
  FROM (SELECT category_name, min(batch) AS batch FROM (
    SELECT pet_category AS category_name, 0 AS batch FROM flat_sales WHERE pet_category IS NOT NULL
    UNION ALL SELECT pet_category, 1 FROM flat_sales_late WHERE pet_category IS NOT NULL) AS k GROUP BY category_name) AS f),
t_product_rows AS (SELECT sale_product_id AS product_id, product_name AS name, product_category AS category, product_price AS price, product_quantity AS quantity, product_weight AS weight, product_color AS color, product_size AS size, product_brand AS brand, product_material AS material, product_description AS description, product_rating AS rating, product_reviews AS reviews, product_release_date AS release_date, product_expiry_date AS expiry_date, pet_category AS category_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM flat_sales WHERE sale_product_id IS NOT NULL) AS t WHERE rn = 1),
t_product AS (SELECT p.product_id, p.name, p.category, p.price, p.quantity, p.weight, p.color, p.size, p.brand, p.material, p.description, p.rating, p.reviews, p.release_date, p.expiry_date, c.pet_category_id
  FROM t_product_rows AS p LEFT JOIN stable_cats AS c ON p.category_name = c.category_name),
s_product_rows AS (SELECT sale_product_id AS product_id, product_name AS name, product_category AS category, product_price AS price, product_quantity AS quantity, product_weight AS weight, product_color AS color, product_size AS size, product_brand AS brand, product_material AS material, product_description AS description, product_rating AS rating, product_reviews AS reviews, product_release_date AS release_date, product_expiry_date AS expiry_date, pet_category AS category_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM flat_sales_late WHERE sale_product_id IS NOT NULL) AS t WHERE rn = 1),
s_product AS (SELECT p.product_id, p.name, p.category, p.price, p.quantity, p.weight, p.color, p.size, p.brand, p.material, p.description, p.rating, p.reviews, p.release_date, p.expiry_date, c.pet_category_id
  FROM s_product_rows AS p LEFT JOIN stable_cats AS c ON p.category_name = c.category_name)
SELECT product_id, name, category, price, quantity, weight, color, size, brand, material, description, rating, reviews, release_date, expiry_date, pet_category_id FROM t_product WHERE product_id NOT IN (SELECT product_id FROM s_product)
UNION ALL SELECT product_id, name, category, price, quantity, weight, color, size, brand, material, description, rating, reviews, release_date, expiry_date, pet_category_id FROM s_product
