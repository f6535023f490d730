profile(table_name, column_name, row_count, distinct_count, min_value, max_value, mean_value) AS (
    SELECT 'order_headers', 'order_id', count(*), count(DISTINCT order_id), NULL, NULL, NULL FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'customer_id', count(*), count(DISTINCT customer_id), NULL, NULL, NULL FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'order_status', count(*), count(DISTINCT order_status), NULL, NULL, NULL FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'order_purchase_timestamp', count(*), count(DISTINCT order_purchase_timestamp), NULL, NULL, NULL FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'order_approved_at', count(*), count(DISTINCT order_approved_at), NULL, NULL, NULL FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'order_delivered_carrier_date', count(*), count(DISTINCT order_delivered_carrier_date), NULL, NULL, NULL FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'order_delivered_customer_date', count(*), count(DISTINCT order_delivered_customer_date), NULL, NULL, NULL FROM order_headers
    UNION ALL
    SELECT 'order_headers', 'order_estimated_delivery_date', count(*), count(DISTINCT order_estimated_delivery_date), NULL, NULL, NULL FROM order_headers
    UNION ALL
    SELECT 'customers', 'customer_id', count(*), count(DISTINCT customer_id), NULL, NULL, NULL FROM customers
    UNION ALL
    SELECT 'customers', 'customer_unique_id', count(*), count(DISTINCT customer_unique_id), NULL, NULL, NULL FROM customers
    UNION ALL
    SELECT 'customers', 'customer_zip_code_prefix', count(*), count(DISTINCT customer_zip_code_prefix), CAST(min(customer_zip_code_prefix) AS DOUBLE), CAST(max(customer_zip_code_prefix) AS DOUBLE), CAST(sum(customer_zip_code_prefix) AS DOUBLE) / nullif(count(customer_zip_code_prefix), 0) FROM customers
    UNION ALL
    SELECT 'customers', 'customer_city', count(*), count(DISTINCT customer_city), NULL, NULL, NULL FROM customers
    UNION ALL
    SELECT 'customers', 'customer_state', count(*), count(DISTINCT customer_state), NULL, NULL, NULL FROM customers
    UNION ALL
    SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*), count(DISTINCT geolocation_zip_code_prefix), CAST(min(geolocation_zip_code_prefix) AS DOUBLE), CAST(max(geolocation_zip_code_prefix) AS DOUBLE), CAST(sum(geolocation_zip_code_prefix) AS DOUBLE) / nullif(count(geolocation_zip_code_prefix), 0) FROM geolocation
    UNION ALL
    SELECT 'geolocation', 'geolocation_lat', count(*), count(DISTINCT geolocation_lat), NULL, NULL, NULL FROM geolocation
    UNION ALL
    SELECT 'geolocation', 'geolocation_lng', count(*), count(DISTINCT geolocation_lng), NULL, NULL, NULL FROM geolocation
    UNION ALL
    SELECT 'geolocation', 'geolocation_city', count(*), count(DISTINCT geolocation_city), NULL, NULL, NULL FROM geolocation
    UNION ALL
    SELECT 'geolocation', 'geolocation_state', count(*), count(DISTINCT geolocation_state), NULL, NULL, NULL FROM geolocation
    UNION ALL
    SELECT 'order_items', 'order_id', count(*), count(DISTINCT order_id), NULL, NULL, NULL FROM order_items
    UNION ALL
    SELECT 'order_items', 'order_item_id', count(*), count(DISTINCT order_item_id), CAST(min(order_item_id) AS DOUBLE), CAST(max(order_item_id) AS DOUBLE), CAST(sum(order_item_id) AS DOUBLE) / nullif(count(order_item_id), 0) FROM order_items
    UNION ALL
    SELECT 'order_items', 'product_id', count(*), count(DISTINCT product_id), NULL, NULL, NULL FROM order_items
    UNION ALL
    SELECT 'order_items', 'seller_id', count(*), count(DISTINCT seller_id), NULL, NULL, NULL FROM order_items
    UNION ALL
    SELECT 'order_items', 'shipping_limit_date', count(*), count(DISTINCT shipping_limit_date), NULL, NULL, NULL FROM order_items
    UNION ALL
    SELECT 'order_items', 'price', count(*), count(DISTINCT price), CAST(min(price) AS DOUBLE), CAST(max(price) AS DOUBLE), CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) FROM order_items
    UNION ALL
    SELECT 'order_items', 'freight_value', count(*), count(DISTINCT freight_value), CAST(min(freight_value) AS DOUBLE), CAST(max(freight_value) AS DOUBLE), CAST(sum(freight_value) AS DOUBLE) / nullif(count(freight_value), 0) FROM order_items
    UNION ALL
    SELECT 'order_payments', 'order_id', count(*), count(DISTINCT order_id), NULL, NULL, NULL FROM order_payments
    UNION ALL
    SELECT 'order_payments', 'payment_sequential', count(*), count(DISTINCT payment_sequential), CAST(min(payment_sequential) AS DOUBLE), CAST(max(payment_sequential) AS DOUBLE), CAST(sum(payment_sequential) AS DOUBLE) / nullif(count(payment_sequential), 0) FROM order_payments
    UNION ALL
    SELECT 'order_payments', 'payment_type', count(*), count(DISTINCT payment_type), NULL, NULL, NULL FROM order_payments
    UNION ALL
    SELECT 'order_payments', 'payment_installments', count(*), count(DISTINCT payment_installments), CAST(min(payment_installments) AS DOUBLE), CAST(max(payment_installments) AS DOUBLE), CAST(sum(payment_installments) AS DOUBLE) / nullif(count(payment_installments), 0) FROM order_payments
    UNION ALL
    SELECT 'order_payments', 'payment_value', count(*), count(DISTINCT payment_value), CAST(min(payment_value) AS DOUBLE), CAST(max(payment_value) AS DOUBLE), CAST(sum(payment_value) AS DOUBLE) / nullif(count(payment_value), 0) FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'review_id', count(*), count(DISTINCT review_id), NULL, NULL, NULL FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'order_id', count(*), count(DISTINCT order_id), NULL, NULL, NULL FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'review_score', count(*), count(DISTINCT review_score), CAST(min(review_score) AS DOUBLE), CAST(max(review_score) AS DOUBLE), CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'review_comment_title', count(*), count(DISTINCT review_comment_title), NULL, NULL, NULL FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'review_comment_message', count(*), count(DISTINCT review_comment_message), NULL, NULL, NULL FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'review_creation_date', count(*), count(DISTINCT review_creation_date), NULL, NULL, NULL FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'review_answer_timestamp', count(*), count(DISTINCT review_answer_timestamp), NULL, NULL, NULL FROM order_reviews
    UNION ALL
    SELECT 'products', 'product_id', count(*), count(DISTINCT product_id), NULL, NULL, NULL FROM products
    UNION ALL
    SELECT 'products', 'product_category_name', count(*), count(DISTINCT product_category_name), NULL, NULL, NULL FROM products
    UNION ALL
    SELECT 'products', 'product_name_lenght', count(*), count(DISTINCT product_name_lenght), CAST(min(product_name_lenght) AS DOUBLE), CAST(max(product_name_lenght) AS DOUBLE), CAST(sum(product_name_lenght) AS DOUBLE) / nullif(count(product_name_lenght), 0) FROM products
    UNION ALL
    SELECT 'products', 'product_description_lenght', count(*), count(DISTINCT product_description_lenght), CAST(min(product_description_lenght) AS DOUBLE), CAST(max(product_description_lenght) AS DOUBLE), CAST(sum(product_description_lenght) AS DOUBLE) / nullif(count(product_description_lenght), 0) FROM products
    UNION ALL
    SELECT 'products', 'product_photos_qty', count(*), count(DISTINCT product_photos_qty), CAST(min(product_photos_qty) AS DOUBLE), CAST(max(product_photos_qty) AS DOUBLE), CAST(sum(product_photos_qty) AS DOUBLE) / nullif(count(product_photos_qty), 0) FROM products
    UNION ALL
    SELECT 'products', 'product_weight_g', count(*), count(DISTINCT product_weight_g), CAST(min(product_weight_g) AS DOUBLE), CAST(max(product_weight_g) AS DOUBLE), CAST(sum(product_weight_g) AS DOUBLE) / nullif(count(product_weight_g), 0) FROM products
    UNION ALL
    SELECT 'products', 'product_length_cm', count(*), count(DISTINCT product_length_cm), CAST(min(product_length_cm) AS DOUBLE), CAST(max(product_length_cm) AS DOUBLE), CAST(sum(product_length_cm) AS DOUBLE) / nullif(count(product_length_cm), 0) FROM products
    UNION ALL
    SELECT 'products', 'product_height_cm', count(*), count(DISTINCT product_height_cm), CAST(min(product_height_cm) AS DOUBLE), CAST(max(product_height_cm) AS DOUBLE), CAST(sum(product_height_cm) AS DOUBLE) / nullif(count(product_height_cm), 0) FROM products
    UNION ALL
    SELECT 'products', 'product_width_cm', count(*), count(DISTINCT product_width_cm), CAST(min(product_width_cm) AS DOUBLE), CAST(max(product_width_cm) AS DOUBLE), CAST(sum(product_width_cm) AS DOUBLE) / nullif(count(product_width_cm), 0) FROM products
    UNION ALL
    SELECT 'sellers', 'seller_id', count(*), count(DISTINCT seller_id), NULL, NULL, NULL FROM sellers
    UNION ALL
    SELECT 'sellers', 'seller_zip_code_prefix', count(*), count(DISTINCT seller_zip_code_prefix), CAST(min(seller_zip_code_prefix) AS DOUBLE), CAST(max(seller_zip_code_prefix) AS DOUBLE), CAST(sum(seller_zip_code_prefix) AS DOUBLE) / nullif(count(seller_zip_code_prefix), 0) FROM sellers
    UNION ALL
    SELECT 'sellers', 'seller_city', count(*), count(DISTINCT seller_city), NULL, NULL, NULL FROM sellers
    UNION ALL
    SELECT 'sellers', 'seller_state', count(*), count(DISTINCT seller_state), NULL, NULL, NULL FROM sellers
    UNION ALL
    SELECT 'category_translation', 'column1', count(*), count(DISTINCT column1), NULL, NULL, NULL FROM category_translation WHERE column1 IS DISTINCT FROM 'product_category_name'
    UNION ALL
    SELECT 'category_translation', 'column2', count(*), count(DISTINCT column2), NULL, NULL, NULL FROM category_translation WHERE column1 IS DISTINCT FROM 'product_category_name'
)
SELECT table_name, column_name, row_count, distinct_count, row_count - distinct_count AS surplus_count, min_value, max_value, mean_value
FROM profile
