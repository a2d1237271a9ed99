WITH bought AS (
  SELECT DISTINCT sale_customer_id AS customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month
  FROM (SELECT * FROM flat_sales UNION ALL BY NAME SELECT * FROM flat_sales_late) AS f
  WHERE store_name IS NOT NULL AND store_city IS NOT NULL AND supplier_name IS NOT NULL AND supplier_contact IS NOT NULL
    AND sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_customers,
  cohort_size, count(*) / CAST(cohort_size AS DOUBLE) AS retention
FROM bought JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
