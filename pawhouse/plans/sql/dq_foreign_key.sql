SELECT source_file, id, 'sale_customer_id' AS column_name, sale_customer_id AS value FROM flat_sales_late WHERE sale_customer_id IS NOT NULL AND sale_customer_id NOT IN (SELECT sale_customer_id FROM flat_sales WHERE sale_customer_id IS NOT NULL)
UNION ALL
SELECT source_file, id, 'sale_seller_id' AS column_name, sale_seller_id AS value FROM flat_sales_late WHERE sale_seller_id IS NOT NULL AND sale_seller_id NOT IN (SELECT sale_seller_id FROM flat_sales WHERE sale_seller_id IS NOT NULL)
UNION ALL
SELECT source_file, id, 'sale_product_id' AS column_name, sale_product_id AS value FROM flat_sales_late WHERE sale_product_id IS NOT NULL AND sale_product_id NOT IN (SELECT sale_product_id FROM flat_sales WHERE sale_product_id IS NOT NULL)
