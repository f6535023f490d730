SELECT c.customer_unique_id, count(DISTINCT i.order_id) AS total_orders, CAST(sum(i.price + i.freight_value) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items i JOIN fact_orders f ON i.order_id = f.order_id JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_unique_id
