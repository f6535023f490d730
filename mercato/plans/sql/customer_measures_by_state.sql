cust AS (SELECT customer_key, customer_unique_id, customer_state FROM dim_customer),
persons AS (SELECT customer_state, count(DISTINCT customer_unique_id) AS total_customers FROM cust GROUP BY customer_state),
ord AS (SELECT f.order_id, c.customer_unique_id, c.customer_state FROM fact_orders f JOIN cust c ON f.customer_key = c.customer_key),
pp AS (SELECT customer_state, customer_unique_id, count(DISTINCT order_id) AS n FROM ord GROUP BY 1, 2),
beh AS (
    SELECT customer_state, avg(CAST(n AS DOUBLE)) AS avg_orders_per_customer,
           nullif(count(*) FILTER (WHERE n = 1), 0) AS one_time_customers, nullif(count(*) FILTER (WHERE n > 1), 0) AS repeat_customers
    FROM pp GROUP BY customer_state
),
om AS (SELECT order_id, sum(price) AS p, sum(freight_value) AS f FROM fact_order_items GROUP BY order_id),
rev AS (
    SELECT o.customer_state,
           CAST(CASE WHEN sum(om.p) IS NULL AND sum(om.f) IS NULL THEN NULL ELSE coalesce(sum(om.p), 0) + coalesce(sum(om.f), 0) END AS DECIMAL(21,2)) AS revenue_by_geography
    FROM ord o JOIN om ON o.order_id = om.order_id GROUP BY o.customer_state
),
pay AS (
    SELECT c.customer_state, CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS payments_total
    FROM fact_payments p JOIN cust c ON p.customer_key = c.customer_key GROUP BY c.customer_state
)
SELECT p.customer_state, p.total_customers,
       (SELECT nullif(count(DISTINCT seller_id), 0) FROM dim_seller) AS total_sellers,
       b.avg_orders_per_customer, b.one_time_customers, b.repeat_customers,
       CAST(b.repeat_customers AS DOUBLE) / nullif(p.total_customers, 0) AS repeat_customer_rate,
       r.revenue_by_geography, y.payments_total,
       CAST(y.payments_total AS DOUBLE) / nullif(p.total_customers, 0) AS revenue_per_customer,
       (SELECT nullif(count(DISTINCT coalesce(CAST(seller_key AS VARCHAR), '<null>')), 0) FROM fact_order_items) AS active_sellers
FROM persons p
LEFT JOIN beh b ON p.customer_state IS NOT DISTINCT FROM b.customer_state
LEFT JOIN rev r ON p.customer_state IS NOT DISTINCT FROM r.customer_state
LEFT JOIN pay y ON p.customer_state IS NOT DISTINCT FROM y.customer_state
