SELECT source_file, id, 'sale_customer_id' AS column_name FROM flat_sales WHERE sale_customer_id IS NULL
UNION ALL
SELECT source_file, id, 'sale_seller_id' AS column_name FROM flat_sales WHERE sale_seller_id IS NULL
UNION ALL
SELECT source_file, id, 'sale_product_id' AS column_name FROM flat_sales WHERE sale_product_id IS NULL
UNION ALL
SELECT source_file, id, 'store_name' AS column_name FROM flat_sales WHERE store_name IS NULL
UNION ALL
SELECT source_file, id, 'store_city' AS column_name FROM flat_sales WHERE store_city IS NULL
UNION ALL
SELECT source_file, id, 'supplier_name' AS column_name FROM flat_sales WHERE supplier_name IS NULL
UNION ALL
SELECT source_file, id, 'supplier_contact' AS column_name FROM flat_sales WHERE supplier_contact IS NULL
UNION ALL
SELECT source_file, id, 'sale_date' AS column_name FROM flat_sales WHERE sale_date IS NULL
