SELECT f.delivery_days, avg(CAST(i.freight_value AS DOUBLE)) AS avg_freight_cost, count(*) AS total_items
FROM fact_order_items i JOIN fact_orders f ON i.order_id = f.order_id
WHERE f.delivery_days IS NOT NULL GROUP BY f.delivery_days
