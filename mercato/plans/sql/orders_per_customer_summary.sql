opc AS (SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders_per_customer FROM fact_orders f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.customer_unique_id)
SELECT min(orders_per_customer) AS min_orders, max(orders_per_customer) AS max_orders, CAST(trunc(sum(orders_per_customer) / count(*)) AS BIGINT) AS avg_orders FROM opc
