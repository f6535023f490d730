SELECT p.payment_type, count(DISTINCT p.order_id) AS total_orders, avg(CAST(v.order_value AS DOUBLE)) AS avg_order_value
FROM fact_payments p JOIN order_value v ON p.order_id = v.order_id
WHERE v.order_value IS NOT NULL
GROUP BY p.payment_type
