WITH b AS (SELECT CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id, count(*) AS base_rows FROM flat_sales WHERE sale_date IS NOT NULL GROUP BY 1),
l AS (SELECT CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id, count(*) AS late_rows FROM flat_sales_late WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT b.date_id, CAST(b.base_rows AS BIGINT) AS base_rows, CAST(l.late_rows AS BIGINT) AS late_rows FROM b JOIN l ON b.date_id = l.date_id
