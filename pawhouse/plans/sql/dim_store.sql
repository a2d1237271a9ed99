WITH dim_store_rows AS (SELECT store_name AS name, store_location AS address, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city, store_state ORDER BY source_file, id) AS rn FROM flat_sales WHERE store_name IS NOT NULL) AS t WHERE rn = 1),
dim_store AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS INTEGER) AS store_id, name, address, city, state, country, phone, email FROM dim_store_rows)
SELECT * FROM dim_store
