shaped(table_name, column_name, v) AS (
    SELECT 'order_headers', 'order_id', order_id FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'customer_id', customer_id FROM order_headers
    UNION ALL
    SELECT 'customers', 'customer_id', customer_id FROM customers
    UNION ALL
    SELECT 'customers', 'customer_unique_id', customer_unique_id FROM customers
    UNION ALL
    SELECT 'customers', 'customer_city', customer_city FROM customers
    UNION ALL
    SELECT 'customers', 'customer_state', customer_state FROM customers
    UNION ALL
    SELECT 'geolocation', 'geolocation_city', geolocation_city FROM geolocation
    UNION ALL
    SELECT 'geolocation', 'geolocation_state', geolocation_state FROM geolocation
    UNION ALL
    SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL
    SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL
    SELECT 'order_items', 'seller_id', seller_id FROM order_items
    UNION ALL
    SELECT 'order_payments', 'order_id', order_id FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'review_id', review_id FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
    UNION ALL
    SELECT 'products', 'product_id', product_id FROM products
    UNION ALL
    SELECT 'sellers', 'seller_id', seller_id FROM sellers
    UNION ALL
    SELECT 'sellers', 'seller_city', seller_city FROM sellers
    UNION ALL
    SELECT 'sellers', 'seller_state', seller_state FROM sellers
)
SELECT table_name, column_name, length(rtrim(v, ' ')) AS value_length,
       CASE WHEN v = upper(v) THEN 'UPPERCASE' WHEN v = lower(v) THEN 'lowercase' ELSE 'Mixed Case' END AS casing_type,
       count(*) AS row_count, count(DISTINCT v) AS distinct_values
FROM shaped WHERE v IS NOT NULL GROUP BY ALL
