WITH dim_pet_category AS (SELECT CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS pet_category_id, category_name
  FROM (SELECT DISTINCT pet_category AS category_name FROM flat_sales WHERE pet_category IS NOT NULL) AS c)
SELECT pet_category_id, category_name FROM dim_pet_category
