SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, min(order_purchase_timestamp) AS earliest, max(order_purchase_timestamp) AS latest, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS nulls FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, min(order_approved_at) AS earliest, max(order_approved_at) AS latest, count(*) FILTER (WHERE order_approved_at IS NULL) AS nulls FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, min(order_delivered_carrier_date) AS earliest, max(order_delivered_carrier_date) AS latest, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS nulls FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, min(order_delivered_customer_date) AS earliest, max(order_delivered_customer_date) AS latest, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS nulls FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, min(order_estimated_delivery_date) AS earliest, max(order_estimated_delivery_date) AS latest, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS nulls FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, min(shipping_limit_date) AS earliest, max(shipping_limit_date) AS latest, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS nulls FROM order_items
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, min(review_creation_date) AS earliest, max(review_creation_date) AS latest, count(*) FILTER (WHERE review_creation_date IS NULL) AS nulls FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, min(review_answer_timestamp) AS earliest, max(review_answer_timestamp) AS latest, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS nulls FROM order_reviews
