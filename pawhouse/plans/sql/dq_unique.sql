WITH dim_seller AS (SELECT sale_seller_id AS seller_id, seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email, seller_country AS country, seller_postal_code AS postal_code FROM (SELECT *, row_number() OVER (PARTITION BY sale_seller_id ORDER BY source_file, id) AS rn FROM flat_sales WHERE sale_seller_id IS NOT NULL) AS t WHERE rn = 1)

SELECT 'dim_seller.email' AS rule, email AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(NULL AS VARCHAR) AS key3, CAST(count(*) AS BIGINT) AS row_count
FROM dim_seller WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'dim_supplier.name_contact', supplier_name, supplier_contact, NULL, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country
      FROM flat_sales WHERE supplier_name IS NOT NULL) AS v
WHERE supplier_contact IS NOT NULL GROUP BY supplier_name, supplier_contact HAVING count(*) > 1
UNION ALL
SELECT 'dim_store.name_city_state', store_name, store_city, store_state, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT store_name, store_location, store_city, store_state, store_country, store_phone, store_email
      FROM flat_sales WHERE store_name IS NOT NULL) AS v
WHERE store_city IS NOT NULL AND store_state IS NOT NULL GROUP BY store_name, store_city, store_state HAVING count(*) > 1
