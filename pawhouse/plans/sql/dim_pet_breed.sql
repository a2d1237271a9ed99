WITH dim_pet_breed AS (SELECT CAST(row_number() OVER (ORDER BY breed_name) AS INTEGER) AS pet_breed_id, breed_name
  FROM (SELECT DISTINCT customer_pet_breed AS breed_name FROM flat_sales WHERE customer_pet_breed IS NOT NULL) AS b)
SELECT pet_breed_id, breed_name FROM dim_pet_breed
