WITH dim_date AS (SELECT CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id, sale_date AS full_date, CAST(day(sale_date) AS INTEGER) AS day, CAST(month(sale_date) AS INTEGER) AS month, CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter
  FROM (SELECT DISTINCT sale_date FROM (SELECT sale_date FROM flat_sales) AS s WHERE sale_date IS NOT NULL) AS d)
SELECT * FROM dim_date
