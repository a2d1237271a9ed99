WITH stores AS (
  SELECT store_email AS email,
    (SELECT store_name FROM flat_sales WHERE store_email = e.store_email AND store_name IS NOT NULL GROUP BY store_name ORDER BY count(*) DESC, store_name LIMIT 1) AS name,
    (SELECT store_city FROM flat_sales WHERE store_email = e.store_email AND store_city IS NOT NULL GROUP BY store_city ORDER BY count(*) DESC, store_city LIMIT 1) AS city
  FROM (SELECT DISTINCT store_email FROM flat_sales WHERE store_email IS NOT NULL) AS e),
suppliers AS (
  SELECT supplier_email AS email,
    (SELECT supplier_name FROM flat_sales WHERE supplier_email = e.supplier_email AND supplier_name IS NOT NULL GROUP BY supplier_name ORDER BY count(*) DESC, supplier_name LIMIT 1) AS name,
    (SELECT supplier_contact FROM flat_sales WHERE supplier_email = e.supplier_email AND supplier_contact IS NOT NULL GROUP BY supplier_contact ORDER BY count(*) DESC, supplier_contact LIMIT 1) AS contact
  FROM (SELECT DISTINCT supplier_email FROM flat_sales WHERE supplier_email IS NOT NULL) AS e),
completed AS (
  SELECT source_file, id, coalesce(store_name, s.name) AS store_name, coalesce(store_city, s.city) AS store_city,
    coalesce(supplier_name, p.name) AS supplier_name, coalesce(supplier_contact, p.contact) AS supplier_contact, sale_total_price
  FROM flat_sales AS f LEFT JOIN stores AS s ON f.store_email = s.email LEFT JOIN suppliers AS p ON f.supplier_email = p.email
  WHERE store_name IS NULL OR store_city IS NULL OR supplier_name IS NULL OR supplier_contact IS NULL)
SELECT *, store_name IS NOT NULL AND store_city IS NOT NULL AND supplier_name IS NOT NULL AND supplier_contact IS NOT NULL AS recovered
FROM completed
