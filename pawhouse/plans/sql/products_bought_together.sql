WITH bought AS (
  SELECT DISTINCT sale_customer_id AS customer, sale_product_id AS product
  FROM (SELECT * FROM flat_sales UNION ALL BY NAME SELECT * FROM flat_sales_late) AS f
  WHERE store_name IS NOT NULL AND store_city IS NOT NULL AND supplier_name IS NOT NULL AND supplier_contact IS NOT NULL
    AND sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL),
shared AS (
  SELECT a.product AS product_id, b.product AS other_product_id, count(*) AS shared_customers
  FROM bought AS a JOIN bought AS b ON a.customer = b.customer AND a.product <> b.product
  GROUP BY a.product, b.product),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, other_product_id) AS rn FROM shared)
SELECT product_id, CAST(rn AS INTEGER) AS rank, other_product_id, shared_customers,
  (SELECT count(*) FROM bought WHERE product = product_id) AS product_customers
FROM ranked WHERE rn <= 5
