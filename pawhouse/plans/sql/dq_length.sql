WITH limits AS (SELECT column_name, max_length FROM column_specs WHERE table_name = 'flat_sales' AND max_length IS NOT NULL)
SELECT f.source_file, f.id, 'customer_first_name' AS column_name, CAST(length(f.customer_first_name) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'customer_first_name' WHERE length(f.customer_first_name) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'customer_last_name' AS column_name, CAST(length(f.customer_last_name) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'customer_last_name' WHERE length(f.customer_last_name) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'customer_email' AS column_name, CAST(length(f.customer_email) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'customer_email' WHERE length(f.customer_email) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'customer_country' AS column_name, CAST(length(f.customer_country) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'customer_country' WHERE length(f.customer_country) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'customer_postal_code' AS column_name, CAST(length(f.customer_postal_code) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'customer_postal_code' WHERE length(f.customer_postal_code) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'customer_pet_type' AS column_name, CAST(length(f.customer_pet_type) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'customer_pet_type' WHERE length(f.customer_pet_type) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'customer_pet_name' AS column_name, CAST(length(f.customer_pet_name) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'customer_pet_name' WHERE length(f.customer_pet_name) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'customer_pet_breed' AS column_name, CAST(length(f.customer_pet_breed) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'customer_pet_breed' WHERE length(f.customer_pet_breed) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'seller_first_name' AS column_name, CAST(length(f.seller_first_name) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'seller_first_name' WHERE length(f.seller_first_name) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'seller_last_name' AS column_name, CAST(length(f.seller_last_name) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'seller_last_name' WHERE length(f.seller_last_name) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'seller_email' AS column_name, CAST(length(f.seller_email) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'seller_email' WHERE length(f.seller_email) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'seller_country' AS column_name, CAST(length(f.seller_country) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'seller_country' WHERE length(f.seller_country) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'seller_postal_code' AS column_name, CAST(length(f.seller_postal_code) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'seller_postal_code' WHERE length(f.seller_postal_code) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'product_name' AS column_name, CAST(length(f.product_name) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'product_name' WHERE length(f.product_name) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'product_category' AS column_name, CAST(length(f.product_category) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'product_category' WHERE length(f.product_category) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'store_name' AS column_name, CAST(length(f.store_name) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'store_name' WHERE length(f.store_name) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'store_location' AS column_name, CAST(length(f.store_location) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'store_location' WHERE length(f.store_location) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'store_city' AS column_name, CAST(length(f.store_city) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'store_city' WHERE length(f.store_city) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'store_state' AS column_name, CAST(length(f.store_state) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'store_state' WHERE length(f.store_state) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'store_country' AS column_name, CAST(length(f.store_country) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'store_country' WHERE length(f.store_country) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'store_phone' AS column_name, CAST(length(f.store_phone) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'store_phone' WHERE length(f.store_phone) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'store_email' AS column_name, CAST(length(f.store_email) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'store_email' WHERE length(f.store_email) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'pet_category' AS column_name, CAST(length(f.pet_category) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'pet_category' WHERE length(f.pet_category) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'product_color' AS column_name, CAST(length(f.product_color) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'product_color' WHERE length(f.product_color) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'product_size' AS column_name, CAST(length(f.product_size) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'product_size' WHERE length(f.product_size) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'product_brand' AS column_name, CAST(length(f.product_brand) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'product_brand' WHERE length(f.product_brand) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'product_material' AS column_name, CAST(length(f.product_material) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'product_material' WHERE length(f.product_material) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'product_description' AS column_name, CAST(length(f.product_description) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'product_description' WHERE length(f.product_description) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'supplier_name' AS column_name, CAST(length(f.supplier_name) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'supplier_name' WHERE length(f.supplier_name) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'supplier_contact' AS column_name, CAST(length(f.supplier_contact) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'supplier_contact' WHERE length(f.supplier_contact) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'supplier_email' AS column_name, CAST(length(f.supplier_email) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'supplier_email' WHERE length(f.supplier_email) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'supplier_phone' AS column_name, CAST(length(f.supplier_phone) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'supplier_phone' WHERE length(f.supplier_phone) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'supplier_address' AS column_name, CAST(length(f.supplier_address) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'supplier_address' WHERE length(f.supplier_address) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'supplier_city' AS column_name, CAST(length(f.supplier_city) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'supplier_city' WHERE length(f.supplier_city) > l.max_length
UNION ALL
SELECT f.source_file, f.id, 'supplier_country' AS column_name, CAST(length(f.supplier_country) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length FROM flat_sales AS f JOIN limits AS l ON l.column_name = 'supplier_country' WHERE length(f.supplier_country) > l.max_length
