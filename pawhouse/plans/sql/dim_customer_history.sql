WITH rows_of_days AS (
  SELECT *, row_number() OVER (PARTITION BY sale_customer_id, sale_date ORDER BY batch DESC, source_file DESC, id DESC) AS rn
  FROM (SELECT *, 0 AS batch FROM flat_sales UNION ALL BY NAME SELECT *, 1 AS batch FROM flat_sales_late) AS f
  WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
days AS (
  SELECT sale_customer_id AS customer_id, sale_date, customer_first_name AS first_name, customer_last_name AS last_name,
    customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code,
    customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed,
    row_number() OVER (PARTITION BY sale_customer_id ORDER BY sale_date) AS nth
  FROM rows_of_days WHERE rn = 1),
changes AS (
  SELECT d.* FROM days AS d LEFT JOIN days AS p ON p.customer_id = d.customer_id AND p.nth = d.nth - 1
  WHERE p.nth IS NULL OR d.first_name IS DISTINCT FROM p.first_name OR d.last_name IS DISTINCT FROM p.last_name
    OR d.age IS DISTINCT FROM p.age OR d.email IS DISTINCT FROM p.email OR d.country IS DISTINCT FROM p.country
    OR d.postal_code IS DISTINCT FROM p.postal_code OR d.pet_type IS DISTINCT FROM p.pet_type
    OR d.pet_name IS DISTINCT FROM p.pet_name OR d.pet_breed IS DISTINCT FROM p.pet_breed)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, age, email, country, postal_code,
  pet_type, pet_name, pet_breed, sale_date AS valid_from, lead(sale_date) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date)
