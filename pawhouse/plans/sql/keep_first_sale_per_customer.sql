WITH allrows AS (SELECT * FROM flat_sales UNION ALL SELECT * FROM flat_sales_late),
ranked AS (SELECT sale_customer_id AS customer_id, sale_date, source_file, id, customer_email, sale_total_price,
  row_number() OVER (PARTITION BY sale_customer_id ORDER BY sale_date NULLS LAST, source_file, id) AS rn,
  count(*) OVER (PARTITION BY sale_customer_id) AS sales
  FROM allrows WHERE sale_customer_id IS NOT NULL)
SELECT customer_id, sale_date, source_file, id, customer_email, sale_total_price, CAST(sales AS BIGINT) AS sales FROM ranked WHERE rn = 1
