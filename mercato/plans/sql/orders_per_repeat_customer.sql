opc AS (SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders_per_customer FROM fact_orders f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.customer_unique_id)
SELECT count(*) AS repeat_customers, CAST(sum(orders_per_customer) AS DOUBLE) / nullif(count(*), 0) AS avg_orders_per_repeat_customer FROM opc WHERE orders_per_customer > 1
