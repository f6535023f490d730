SELECT 'order_headers' AS table_name, 'order_id' AS key_columns, coalesce(CAST(order_id AS VARCHAR), 'NULL') AS key_value, count(*) AS occurrences FROM order_headers GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'customers', 'customer_id', coalesce(CAST(customer_id AS VARCHAR), 'NULL'), count(*) FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_id', coalesce(CAST(product_id AS VARCHAR), 'NULL'), count(*) FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'sellers', 'seller_id', coalesce(CAST(seller_id AS VARCHAR), 'NULL'), count(*) FROM sellers GROUP BY seller_id HAVING count(*) > 1
UNION ALL SELECT 'order_reviews', 'review_id', coalesce(CAST(review_id AS VARCHAR), 'NULL'), count(*) FROM order_reviews GROUP BY review_id HAVING count(*) > 1
UNION ALL SELECT 'order_items', 'order_id,order_item_id', coalesce(CAST(order_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(order_item_id AS VARCHAR), 'NULL'), count(*) FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL SELECT 'order_payments', 'order_id,payment_sequential', coalesce(CAST(order_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(payment_sequential AS VARCHAR), 'NULL'), count(*) FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1
UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix,geolocation_lat,geolocation_lng', coalesce(CAST(geolocation_zip_code_prefix AS VARCHAR), 'NULL') || '|' || coalesce(geolocation_lat, 'NULL') || '|' || coalesce(geolocation_lng, 'NULL'), count(*) FROM geolocation GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng HAVING count(*) > 1
