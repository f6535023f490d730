SELECT f.delivery_days, count(DISTINCT f.order_id) AS total_orders, avg(CAST(v.order_value AS DOUBLE)) AS avg_order_value
FROM fact_orders f JOIN order_value v ON f.order_id = v.order_id
WHERE f.delivery_days IS NOT NULL GROUP BY f.delivery_days
