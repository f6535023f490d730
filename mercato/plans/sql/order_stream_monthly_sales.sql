sold AS (
    SELECT f.order_id, f.purchase_date_key // 10000 AS year, (f.purchase_date_key // 100) % 100 AS month_number, v.order_value
    FROM fact_orders f JOIN order_value v ON f.order_id = v.order_id
    WHERE f.order_status = 'delivered' AND f.purchase_date_key IS NOT NULL
),
monthly AS (
    SELECT year, month_number, count(DISTINCT order_id) AS total_orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue
    FROM sold GROUP BY year, month_number
)
SELECT CAST(year AS INTEGER) AS year, CAST(month_number AS INTEGER) AS month_number,
       monthname(make_date(2000, CAST(month_number AS INTEGER), 1)) AS month_name_full,
       total_orders, total_revenue,
       CAST(total_revenue AS DOUBLE) / total_orders AS avg_order_value,
       CASE WHEN lag(total_orders) OVER w >= 100
            THEN 100.0 * (total_orders - lag(total_orders) OVER w) / lag(total_orders) OVER w END AS orders_mom_pct,
       CASE WHEN lag(total_revenue) OVER w >= 10000
            THEN 100.0 * CAST(total_revenue - lag(total_revenue) OVER w AS DOUBLE) / CAST(lag(total_revenue) OVER w AS DOUBLE) END AS revenue_mom_pct
FROM monthly
WINDOW w AS (ORDER BY year, month_number)
