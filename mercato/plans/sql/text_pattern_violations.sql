-- Text rule violations per raw column.
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(order_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM order_headers AS x
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(customer_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM order_headers AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(customer_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM customers AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(customer_unique_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM customers AS x
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(order_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM order_items AS x
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(product_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM order_items AS x
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(seller_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM order_items AS x
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(order_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM order_payments AS x
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(review_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM order_reviews AS x
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(order_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM order_reviews AS x
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(product_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM products AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'id_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(seller_id AS VARCHAR), ' ')) BETWEEN 32 AND 32)) AS violations FROM sellers AS x
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(order_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM order_headers AS x
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(customer_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM order_headers AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(customer_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM customers AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(customer_unique_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM customers AS x
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(order_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM order_items AS x
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(product_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM order_items AS x
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(seller_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM order_items AS x
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(order_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM order_payments AS x
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(review_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM order_reviews AS x
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(order_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM order_reviews AS x
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(product_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM products AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'id_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(seller_id AS VARCHAR), '[0-9a-f]{32}')) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'zip_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(geolocation_zip_code_prefix AS VARCHAR), ' ')) BETWEEN 1 AND 5)) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'zip_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(customer_zip_code_prefix AS VARCHAR), ' ')) BETWEEN 5 AND 5)) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'zip_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(seller_zip_code_prefix AS VARCHAR), ' ')) BETWEEN 5 AND 5)) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'zip_digits' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(geolocation_zip_code_prefix AS VARCHAR), '[^0-9]') OR CAST(geolocation_zip_code_prefix AS VARCHAR) = '')) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'zip_digits' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(customer_zip_code_prefix AS VARCHAR), '[^0-9]') OR CAST(customer_zip_code_prefix AS VARCHAR) = '')) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'zip_digits' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(seller_zip_code_prefix AS VARCHAR), '[^0-9]') OR CAST(seller_zip_code_prefix AS VARCHAR) = '')) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'city_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(geolocation_city AS VARCHAR), ' ')) BETWEEN 2 AND 40)) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'city_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(customer_city AS VARCHAR), ' ')) >= 3)) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'city_length' AS rule, count(*) FILTER (WHERE NOT (length(rtrim(CAST(seller_city AS VARCHAR), ' ')) BETWEEN 0 AND 100)) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'city_letters' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(geolocation_city AS VARCHAR), '[^a-zA-ZÀ-ÿ ]') OR CAST(geolocation_city AS VARCHAR) = '')) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'city_letters' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(customer_city AS VARCHAR), '[^a-zA-ZÀ-ÿ ]') OR CAST(customer_city AS VARCHAR) = '')) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'city_letters' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(seller_city AS VARCHAR), '[^a-zA-ZÀ-ÿ ]') OR CAST(seller_city AS VARCHAR) = '')) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'city_has_letter' AS rule, count(*) FILTER (WHERE NOT regexp_matches(CAST(geolocation_city AS VARCHAR), '[A-Za-z]')) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'city_has_letter' AS rule, count(*) FILTER (WHERE NOT regexp_matches(CAST(customer_city AS VARCHAR), '[A-Za-z]')) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'city_has_letter' AS rule, count(*) FILTER (WHERE NOT regexp_matches(CAST(seller_city AS VARCHAR), '[A-Za-z]')) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(geolocation_city AS VARCHAR) <> trim(CAST(geolocation_city AS VARCHAR), ' ')) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(customer_city AS VARCHAR) <> trim(CAST(customer_city AS VARCHAR), ' ')) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(seller_city AS VARCHAR) <> trim(CAST(seller_city AS VARCHAR), ' ')) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'case' AS rule, count(*) FILTER (WHERE CAST(geolocation_city AS VARCHAR) <> lower(CAST(geolocation_city AS VARCHAR))) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'case' AS rule, count(*) FILTER (WHERE CAST(customer_city AS VARCHAR) <> lower(CAST(customer_city AS VARCHAR))) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'case' AS rule, count(*) FILTER (WHERE CAST(seller_city AS VARCHAR) <> lower(CAST(seller_city AS VARCHAR))) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'state_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(geolocation_state AS VARCHAR), '[A-Za-z]{2}')) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'state_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(customer_state AS VARCHAR), '[A-Za-z]{2}')) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'state_format' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(CAST(seller_state AS VARCHAR), '[A-Za-z]{2}')) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'case' AS rule, count(*) FILTER (WHERE CAST(geolocation_state AS VARCHAR) <> upper(CAST(geolocation_state AS VARCHAR))) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'case' AS rule, count(*) FILTER (WHERE CAST(customer_state AS VARCHAR) <> upper(CAST(customer_state AS VARCHAR))) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'case' AS rule, count(*) FILTER (WHERE CAST(seller_state AS VARCHAR) <> upper(CAST(seller_state AS VARCHAR))) AS violations FROM sellers AS x
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(geolocation_state AS VARCHAR) <> trim(CAST(geolocation_state AS VARCHAR), ' ')) AS violations FROM geolocation AS x
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(customer_state AS VARCHAR) <> trim(CAST(customer_state AS VARCHAR), ' ')) AS violations FROM customers AS x
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(seller_state AS VARCHAR) <> trim(CAST(seller_state AS VARCHAR), ' ')) AS violations FROM sellers AS x
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'category_charset' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(product_category_name AS VARCHAR), '[^a-z_]') OR CAST(product_category_name AS VARCHAR) = '')) AS violations FROM products AS x
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(product_category_name AS VARCHAR) <> trim(CAST(product_category_name AS VARCHAR), ' ')) AS violations FROM products AS x
UNION ALL
SELECT 'category_translation' AS table_name, 'column1' AS column_name, 'category_charset' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(column1 AS VARCHAR), '[^a-z_]') OR CAST(column1 AS VARCHAR) = '')) AS violations FROM (SELECT * FROM category_translation WHERE column1 IS DISTINCT FROM 'product_category_name') AS x
UNION ALL
SELECT 'category_translation' AS table_name, 'column2' AS column_name, 'category_charset' AS rule, count(*) FILTER (WHERE (regexp_matches(CAST(column2 AS VARCHAR), '[^a-z0-9_]') OR CAST(column2 AS VARCHAR) = '')) AS violations FROM (SELECT * FROM category_translation WHERE column1 IS DISTINCT FROM 'product_category_name') AS x
UNION ALL
SELECT 'category_translation' AS table_name, 'column1' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(column1 AS VARCHAR) <> trim(CAST(column1 AS VARCHAR), ' ')) AS violations FROM (SELECT * FROM category_translation WHERE column1 IS DISTINCT FROM 'product_category_name') AS x
UNION ALL
SELECT 'category_translation' AS table_name, 'column2' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(column2 AS VARCHAR) <> trim(CAST(column2 AS VARCHAR), ' ')) AS violations FROM (SELECT * FROM category_translation WHERE column1 IS DISTINCT FROM 'product_category_name') AS x
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 'has_ascii' AS rule, count(*) FILTER (WHERE NOT regexp_matches(CAST(review_comment_message AS VARCHAR), '[ -~]')) AS violations FROM order_reviews AS x
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 'has_ascii' AS rule, count(*) FILTER (WHERE NOT regexp_matches(CAST(review_comment_title AS VARCHAR), '[ -~]')) AS violations FROM order_reviews AS x
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(review_comment_message AS VARCHAR) <> trim(CAST(review_comment_message AS VARCHAR), ' ')) AS violations FROM order_reviews AS x
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 'padding' AS rule, count(*) FILTER (WHERE CAST(review_comment_title AS VARCHAR) <> trim(CAST(review_comment_title AS VARCHAR), ' ')) AS violations FROM order_reviews AS x
