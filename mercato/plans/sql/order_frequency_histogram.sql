opc AS (SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders_per_customer FROM fact_orders f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.customer_unique_id)
SELECT orders_per_customer, count(*) AS customer_count FROM opc GROUP BY orders_per_customer
