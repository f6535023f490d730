SELECT 'order_headers' AS table_name, 'order_approved_at<order_purchase_timestamp' AS rule, count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS violations FROM order_headers
UNION ALL SELECT 'order_headers', 'order_delivered_carrier_date<order_approved_at', count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_delivered_carrier_date<order_purchase_timestamp', count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_delivered_customer_date<order_delivered_carrier_date', count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_delivered_customer_date<order_purchase_timestamp', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_estimated_delivery_date<order_purchase_timestamp', count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_estimated_delivery_date<order_approved_at', count(*) FILTER (WHERE order_estimated_delivery_date < order_approved_at) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_purchase_timestamp>as_of', count(*) FILTER (WHERE order_purchase_timestamp > CAST(now() AS TIMESTAMP)) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_approved_at>as_of', count(*) FILTER (WHERE order_approved_at > CAST(now() AS TIMESTAMP)) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_delivered_carrier_date>as_of', count(*) FILTER (WHERE order_delivered_carrier_date > CAST(now() AS TIMESTAMP)) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_delivered_customer_date>as_of', count(*) FILTER (WHERE order_delivered_customer_date > CAST(now() AS TIMESTAMP)) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_estimated_delivery_date>as_of', count(*) FILTER (WHERE order_estimated_delivery_date > CAST(now() AS TIMESTAMP)) FROM order_headers
UNION ALL SELECT 'order_reviews', 'review_answer_timestamp<review_creation_date', count(*) FILTER (WHERE review_answer_timestamp < review_creation_date) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'review_creation_date_window', count(*) FILTER (WHERE review_creation_date < TIMESTAMP '2016-01-01' OR review_creation_date > CAST(now() AS TIMESTAMP)) FROM order_reviews
UNION ALL SELECT 'order_items', 'shipping_limit_date_window', count(*) FILTER (WHERE year(shipping_limit_date) NOT BETWEEN 2016 AND 2020) FROM order_items
UNION ALL SELECT 'order_items', 'shipping_limit_date<order_purchase_timestamp', count(*) FILTER (WHERE i.shipping_limit_date < o.order_purchase_timestamp) FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
