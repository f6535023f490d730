tr AS (SELECT * FROM category_translation WHERE (column1 = 'product_category_name' AND column2 = 'product_category_name_english') IS NOT TRUE)
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS key_column, 'geolocation_state' AS value_column, coalesce(CAST(geolocation_zip_code_prefix AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(geolocation_state AS VARCHAR), ' '))) AS distinct_values FROM geolocation WHERE geolocation_state IS NOT NULL GROUP BY geolocation_zip_code_prefix HAVING count(DISTINCT lower(trim(CAST(geolocation_state AS VARCHAR), ' '))) > 1
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS key_column, 'geolocation_city' AS value_column, coalesce(CAST(geolocation_zip_code_prefix AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(geolocation_city AS VARCHAR), ' '))) AS distinct_values FROM geolocation WHERE geolocation_city IS NOT NULL GROUP BY geolocation_zip_code_prefix HAVING count(DISTINCT lower(trim(CAST(geolocation_city AS VARCHAR), ' '))) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS key_column, 'customer_state' AS value_column, coalesce(CAST(customer_zip_code_prefix AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(customer_state AS VARCHAR), ' '))) AS distinct_values FROM customers WHERE customer_state IS NOT NULL GROUP BY customer_zip_code_prefix HAVING count(DISTINCT lower(trim(CAST(customer_state AS VARCHAR), ' '))) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS key_column, 'customer_city' AS value_column, coalesce(CAST(customer_zip_code_prefix AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(customer_city AS VARCHAR), ' '))) AS distinct_values FROM customers WHERE customer_city IS NOT NULL GROUP BY customer_zip_code_prefix HAVING count(DISTINCT lower(trim(CAST(customer_city AS VARCHAR), ' '))) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS key_column, 'customer_state' AS value_column, coalesce(CAST(customer_city AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(customer_state AS VARCHAR), ' '))) AS distinct_values FROM customers WHERE customer_state IS NOT NULL GROUP BY customer_city HAVING count(DISTINCT lower(trim(CAST(customer_state AS VARCHAR), ' '))) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS key_column, 'customer_id' AS value_column, coalesce(CAST(customer_unique_id AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(customer_id AS VARCHAR), ' '))) AS distinct_values FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_unique_id HAVING count(DISTINCT lower(trim(CAST(customer_id AS VARCHAR), ' '))) > 1
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS key_column, 'seller_city' AS value_column, coalesce(CAST(seller_zip_code_prefix AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(seller_city AS VARCHAR), ' '))) AS distinct_values FROM sellers WHERE seller_city IS NOT NULL GROUP BY seller_zip_code_prefix HAVING count(DISTINCT lower(trim(CAST(seller_city AS VARCHAR), ' '))) > 1
UNION ALL
SELECT 'category_translation' AS table_name, 'column1' AS key_column, 'column2' AS value_column, coalesce(CAST(column1 AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(column2 AS VARCHAR), ' '))) AS distinct_values FROM tr WHERE column2 IS NOT NULL GROUP BY column1 HAVING count(DISTINCT lower(trim(CAST(column2 AS VARCHAR), ' '))) > 1
UNION ALL
SELECT 'category_translation' AS table_name, 'column2' AS key_column, 'column1' AS value_column, coalesce(CAST(column2 AS VARCHAR), 'NULL') AS key_value, count(DISTINCT lower(trim(CAST(column1 AS VARCHAR), ' '))) AS distinct_values FROM tr WHERE column1 IS NOT NULL GROUP BY column2 HAVING count(DISTINCT lower(trim(CAST(column1 AS VARCHAR), ' '))) > 1
