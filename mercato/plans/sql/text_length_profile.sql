SELECT 'customers' AS table_name, 'customer_city' AS column_name, min(length(rtrim(customer_city, ' '))) AS min_length, max(length(rtrim(customer_city, ' '))) AS max_length, CAST(trunc(sum(length(rtrim(customer_city, ' '))) / count(length(rtrim(customer_city, ' ')))) AS BIGINT) AS avg_length FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, min(length(rtrim(seller_city, ' '))) AS min_length, max(length(rtrim(seller_city, ' '))) AS max_length, CAST(trunc(sum(length(rtrim(seller_city, ' '))) / count(length(rtrim(seller_city, ' ')))) AS BIGINT) AS avg_length FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, min(length(rtrim(geolocation_city, ' '))) AS min_length, max(length(rtrim(geolocation_city, ' '))) AS max_length, CAST(trunc(sum(length(rtrim(geolocation_city, ' '))) / count(length(rtrim(geolocation_city, ' ')))) AS BIGINT) AS avg_length FROM geolocation
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, min(length(rtrim(review_comment_title, ' '))) AS min_length, max(length(rtrim(review_comment_title, ' '))) AS max_length, CAST(trunc(sum(length(rtrim(review_comment_title, ' '))) / count(length(rtrim(review_comment_title, ' ')))) AS BIGINT) AS avg_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, min(length(rtrim(review_comment_message, ' '))) AS min_length, max(length(rtrim(review_comment_message, ' '))) AS max_length, CAST(trunc(sum(length(rtrim(review_comment_message, ' '))) / count(length(rtrim(review_comment_message, ' ')))) AS BIGINT) AS avg_length FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, min(length(rtrim(product_category_name, ' '))) AS min_length, max(length(rtrim(product_category_name, ' '))) AS max_length, CAST(trunc(sum(length(rtrim(product_category_name, ' '))) / count(length(rtrim(product_category_name, ' ')))) AS BIGINT) AS avg_length FROM products
