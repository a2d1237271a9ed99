WITH dim_seller AS (SELECT sale_seller_id AS seller_id, seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email, seller_country AS country, seller_postal_code AS postal_code FROM (SELECT *, row_number() OVER (PARTITION BY sale_seller_id ORDER BY source_file, id) AS rn FROM flat_sales WHERE sale_seller_id IS NOT NULL) AS t WHERE rn = 1)
SELECT * FROM dim_seller
