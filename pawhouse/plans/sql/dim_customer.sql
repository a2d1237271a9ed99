WITH dim_pet_breed AS (SELECT CAST(row_number() OVER (ORDER BY breed_name) AS INTEGER) AS pet_breed_id, breed_name
  FROM (SELECT DISTINCT customer_pet_breed AS breed_name FROM flat_sales WHERE customer_pet_breed IS NOT NULL) AS b),
dim_customer_rows AS (SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS breed_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn FROM flat_sales WHERE sale_customer_id IS NOT NULL) AS t WHERE rn = 1),
dim_customer AS (SELECT c.customer_id, c.first_name, c.last_name, c.age, c.email, c.country, c.postal_code, c.pet_type, c.pet_name, b.pet_breed_id
  FROM dim_customer_rows AS c LEFT JOIN dim_pet_breed AS b ON c.breed_name = b.breed_name)
SELECT * FROM dim_customer
