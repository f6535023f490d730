opc AS (SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders_per_customer FROM fact_orders f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.customer_unique_id),
t AS (SELECT CASE WHEN orders_per_customer = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type FROM opc)
SELECT customer_type, count(*) AS customer_count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage FROM t GROUP BY customer_type
