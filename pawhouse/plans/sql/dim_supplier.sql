WITH dim_supplier_rows AS (SELECT supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_contact ORDER BY source_file, id) AS rn FROM flat_sales WHERE supplier_name IS NOT NULL) AS t WHERE rn = 1),
dim_supplier AS (SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, contact NULLS FIRST) AS INTEGER) AS supplier_id, name, contact, email, phone, address, city, country FROM dim_supplier_rows)
SELECT * FROM dim_supplier
