SELECT 'order_purchase_timestamp' AS column_name, CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month_number, count(*) AS rows FROM order_headers GROUP BY 2, 3
UNION ALL
SELECT 'order_approved_at' AS column_name, CAST(year(order_approved_at) AS INTEGER) AS year, CAST(month(order_approved_at) AS INTEGER) AS month_number, count(*) AS rows FROM order_headers GROUP BY 2, 3
UNION ALL
SELECT 'order_delivered_carrier_date' AS column_name, CAST(year(order_delivered_carrier_date) AS INTEGER) AS year, CAST(month(order_delivered_carrier_date) AS INTEGER) AS month_number, count(*) AS rows FROM order_headers GROUP BY 2, 3
UNION ALL
SELECT 'order_delivered_customer_date' AS column_name, CAST(year(order_delivered_customer_date) AS INTEGER) AS year, CAST(month(order_delivered_customer_date) AS INTEGER) AS month_number, count(*) AS rows FROM order_headers GROUP BY 2, 3
UNION ALL
SELECT 'order_estimated_delivery_date' AS column_name, CAST(year(order_estimated_delivery_date) AS INTEGER) AS year, CAST(month(order_estimated_delivery_date) AS INTEGER) AS month_number, count(*) AS rows FROM order_headers GROUP BY 2, 3
