l AS (SELECT order_id, price + freight_value AS v FROM fact_order_items WHERE order_id IN (SELECT order_id FROM fact_orders))
SELECT count(DISTINCT order_id) AS total_orders, CAST(sum(v) AS DECIMAL(20,2)) AS total_revenue,
       CAST(min(v) AS DECIMAL(11,2)) AS min_order_value, CAST(max(v) AS DECIMAL(11,2)) AS max_order_value,
       avg(CAST(v AS DOUBLE)) AS avg_order_value
FROM l
