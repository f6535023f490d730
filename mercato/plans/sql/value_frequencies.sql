SELECT 'order_headers' AS table_name, 'order_status' AS column_name, coalesce(CAST(order_status AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM order_headers GROUP BY order_status
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, coalesce(CAST(payment_type AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM order_payments GROUP BY payment_type
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, coalesce(CAST(payment_installments AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM order_payments GROUP BY payment_installments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, coalesce(CAST(review_score AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM order_reviews GROUP BY review_score
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, coalesce(CAST(customer_state AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM customers GROUP BY customer_state
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, coalesce(CAST(seller_state AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM sellers GROUP BY seller_state
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, coalesce(CAST(geolocation_state AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM geolocation GROUP BY geolocation_state
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, coalesce(CAST(product_category_name AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM products GROUP BY product_category_name
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, coalesce(CAST(product_photos_qty AS VARCHAR), 'NULL') AS value, count(*) AS rows FROM products GROUP BY product_photos_qty
