cnt AS (
    SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS n
    FROM fact_orders f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.customer_unique_id
),
people AS (SELECT DISTINCT customer_unique_id FROM dim_customer)
SELECT p.customer_unique_id, c.n AS order_count,
       CASE WHEN c.n = 1 THEN '1 Order' WHEN coalesce(c.n, 0) <= 3 THEN '2–3 Orders' WHEN c.n <= 5 THEN '4–5 Orders' ELSE '6+ Orders' END AS order_frequency_group
FROM people p LEFT JOIN cnt c ON p.customer_unique_id = c.customer_unique_id
