WITH stable_breeds AS (
  SELECT breed_name, CAST(row_number() OVER (ORDER BY batch, breed_name) AS INTEGER) AS pet_breed_id
  FROM (SELECT breed_name, min(batch) AS batch FROM (
    SELECT customer_pet_breed AS breed_name, 0 AS batch FROM flat_sales WHERE customer_pet_breed IS NOT NULL
    UNION ALL SELECT customer_pet_breed, 1 FROM flat_sales_late WHERE customer_pet_breed IS NOT NULL) AS k GROUP BY breed_name) AS f),
t_customer_rows AS (SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS breed_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn FROM flat_sales WHERE sale_customer_id IS NOT NULL) AS t WHERE rn = 1),
t_customer AS (SELECT c.customer_id, c.first_name, c.last_name, c.age, c.email, c.country, c.postal_code, c.pet_type, c.pet_name, b.pet_breed_id
  FROM t_customer_rows AS c LEFT JOIN stable_breeds AS b ON c.breed_name = b.breed_name),
s_customer_rows AS (SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS breed_name FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn FROM flat_sales_late WHERE sale_customer_id IS NOT NULL) AS t WHERE rn = 1),
s_customer AS (SELECT c.customer_id, c.first_name, c.last_name, c.age, c.email, c.country, c.postal_code, c.pet_type, c.pet_name, b.pet_breed_id
  FROM s_customer_rows AS c LEFT JOIN stable_breeds AS b ON c.breed_name = b.breed_name)
SELECT customer_id, first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed_id FROM t_customer WHERE customer_id NOT IN (SELECT customer_id FROM s_customer)
UNION ALL SELECT customer_id, first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed_id FROM s_customer
