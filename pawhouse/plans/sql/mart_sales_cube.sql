WITH products AS (
  SELECT sale_product_id, pet_category FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM flat_sales) AS p WHERE rn = 1),
stores AS (
  SELECT store_name, store_city, store_state, store_country FROM (
    SELECT *, row_number() OVER (PARTITION BY store_name, store_city, store_state ORDER BY source_file, id) AS rn FROM flat_sales) AS s WHERE rn = 1),
fact AS (
  SELECT p.pet_category AS category_name, s.store_country, CAST(year(f.sale_date) AS INTEGER) AS year,
    f.sale_customer_id, f.sale_total_price, f.sale_quantity
  FROM flat_sales AS f
  JOIN stores AS s ON f.store_name = s.store_name AND f.store_city = s.store_city AND f.store_state IS NOT DISTINCT FROM s.store_state
  LEFT JOIN products AS p ON f.sale_product_id = p.sale_product_id
  WHERE f.supplier_name IS NOT NULL AND f.supplier_contact IS NOT NULL)
SELECT category_name, store_country, year, grouping(category_name) = 1 AS all_categories, grouping(store_country) = 1 AS all_countries,
  grouping(year) = 1 AS all_years, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue, CAST(sum(sale_quantity) AS BIGINT) AS units,
  count(*) AS sales, count(DISTINCT sale_customer_id) AS buyers
FROM fact GROUP BY CUBE (category_name, store_country, year)
