SELECT sale_customer_id AS customer_id, 'customer_first_name' AS column_name, CAST(count(DISTINCT customer_first_name) + max(CASE WHEN customer_first_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_first_name) + max(CASE WHEN customer_first_name IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT sale_customer_id AS customer_id, 'customer_last_name' AS column_name, CAST(count(DISTINCT customer_last_name) + max(CASE WHEN customer_last_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_last_name) + max(CASE WHEN customer_last_name IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT sale_customer_id AS customer_id, 'customer_age' AS column_name, CAST(count(DISTINCT customer_age) + max(CASE WHEN customer_age IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_age) + max(CASE WHEN customer_age IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT sale_customer_id AS customer_id, 'customer_email' AS column_name, CAST(count(DISTINCT customer_email) + max(CASE WHEN customer_email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_email) + max(CASE WHEN customer_email IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT sale_customer_id AS customer_id, 'customer_country' AS column_name, CAST(count(DISTINCT customer_country) + max(CASE WHEN customer_country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_country) + max(CASE WHEN customer_country IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT sale_customer_id AS customer_id, 'customer_postal_code' AS column_name, CAST(count(DISTINCT customer_postal_code) + max(CASE WHEN customer_postal_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_postal_code) + max(CASE WHEN customer_postal_code IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT sale_customer_id AS customer_id, 'customer_pet_type' AS column_name, CAST(count(DISTINCT customer_pet_type) + max(CASE WHEN customer_pet_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_pet_type) + max(CASE WHEN customer_pet_type IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT sale_customer_id AS customer_id, 'customer_pet_name' AS column_name, CAST(count(DISTINCT customer_pet_name) + max(CASE WHEN customer_pet_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_pet_name) + max(CASE WHEN customer_pet_name IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT sale_customer_id AS customer_id, 'customer_pet_breed' AS column_name, CAST(count(DISTINCT customer_pet_breed) + max(CASE WHEN customer_pet_breed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id HAVING count(DISTINCT customer_pet_breed) + max(CASE WHEN customer_pet_breed IS NULL THEN 1 ELSE 0 END) > 1
