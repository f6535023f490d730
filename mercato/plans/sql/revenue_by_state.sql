SELECT c.customer_state, count(DISTINCT c.customer_unique_id) AS total_customers, count(DISTINCT f.order_id) AS total_orders,
       CAST(coalesce(sum(v.order_value), 0) AS DECIMAL(20,2)) AS total_revenue
FROM fact_orders f JOIN dim_customer c ON f.customer_key = c.customer_key LEFT JOIN order_value v ON f.order_id = v.order_id
GROUP BY c.customer_state
