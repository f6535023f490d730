bought AS (
    SELECT c.customer_unique_id, o.order_id, strptime(CAST(o.purchase_date_key AS VARCHAR), '%Y%m%d')::DATE AS day
    FROM fact_orders o JOIN dim_customer c ON o.customer_key = c.customer_key
    WHERE order_status = 'delivered' AND purchase_date_key IS NOT NULL
),
people AS (
    SELECT customer_unique_id, max(day) AS last_order_date, (SELECT max(day) FROM bought) - max(day) AS recency_days,
           count(DISTINCT b.order_id) AS total_orders, coalesce(sum(coalesce(price, 0) + coalesce(freight_value, 0)), 0) AS total_revenue
    FROM bought b LEFT JOIN fact_order_items i ON b.order_id = i.order_id GROUP BY 1
)
SELECT *, 1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY total_orders) - 1)) // count(*) OVER () AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY total_revenue) - 1)) // count(*) OVER () AS monetary_score
FROM people
