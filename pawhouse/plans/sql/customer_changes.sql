WITH o AS (SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS breed_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn FROM flat_sales WHERE sale_customer_id IS NOT NULL) AS t WHERE rn = 1),
n AS (SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS breed_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn FROM flat_sales_late WHERE sale_customer_id IS NOT NULL) AS t WHERE rn = 1)
SELECT o.customer_id, 'first_name' AS column_name, CAST(o.first_name AS VARCHAR) AS old_value, CAST(n.first_name AS VARCHAR) AS new_value FROM o JOIN n ON o.customer_id = n.customer_id WHERE o.first_name IS DISTINCT FROM n.first_name
UNION ALL
SELECT o.customer_id, 'last_name' AS column_name, CAST(o.last_name AS VARCHAR) AS old_value, CAST(n.last_name AS VARCHAR) AS new_value FROM o JOIN n ON o.customer_id = n.customer_id WHERE o.last_name IS DISTINCT FROM n.last_name
UNION ALL
SELECT o.customer_id, 'age' AS column_name, CAST(o.age AS VARCHAR) AS old_value, CAST(n.age AS VARCHAR) AS new_value FROM o JOIN n ON o.customer_id = n.customer_id WHERE o.age IS DISTINCT FROM n.age
UNION ALL
SELECT o.customer_id, 'email' AS column_name, CAST(o.email AS VARCHAR) AS old_value, CAST(n.email AS VARCHAR) AS new_value FROM o JOIN n ON o.customer_id = n.customer_id WHERE o.email IS DISTINCT FROM n.email
UNION ALL
SELECT o.customer_id, 'country' AS column_name, CAST(o.country AS VARCHAR) AS old_value, CAST(n.country AS VARCHAR) AS new_value FROM o JOIN n ON o.customer_id = n.customer_id WHERE o.country IS DISTINCT FROM n.country
UNION ALL
SELECT o.customer_id, 'postal_code' AS column_name, CAST(o.postal_code AS VARCHAR) AS old_value, CAST(n.postal_code AS VARCHAR) AS new_value FROM o JOIN n ON o.customer_id = n.customer_id WHERE o.postal_code IS DISTINCT FROM n.postal_code
UNION ALL
SELECT o.customer_id, 'pet_type' AS column_name, CAST(o.pet_type AS VARCHAR) AS old_value, CAST(n.pet_type AS VARCHAR) AS new_value FROM o JOIN n ON o.customer_id = n.customer_id WHERE o.pet_type IS DISTINCT FROM n.pet_type
UNION ALL
SELECT o.customer_id, 'pet_name' AS column_name, CAST(o.pet_name AS VARCHAR) AS old_value, CAST(n.pet_name AS VARCHAR) AS new_value FROM o JOIN n ON o.customer_id = n.customer_id WHERE o.pet_name IS DISTINCT FROM n.pet_name
