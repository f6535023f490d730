dated AS (SELECT *, strptime(CAST(purchase_date_key AS VARCHAR), '%Y%m%d')::DATE AS day FROM fact_orders),
aged AS (SELECT *, (SELECT max(day) FROM dated) - day AS age FROM dated),
sums AS (
    SELECT c.customer_state, p.product_category_name_en AS category,
           sum(CASE WHEN age <= 364 THEN coalesce(price, 0) + coalesce(freight_value, 0) ELSE 0 END) AS recent_revenue,
           sum(CASE WHEN age > 364 THEN coalesce(price, 0) + coalesce(freight_value, 0) ELSE 0 END) AS previous_revenue
    FROM fact_order_items i JOIN aged o ON i.order_id = o.order_id
    LEFT JOIN dim_customer c ON o.customer_key = c.customer_key LEFT JOIN dim_product p ON i.product_key = p.product_key
    WHERE age <= 729 GROUP BY ALL
)
SELECT customer_state, category, recent_revenue, previous_revenue, recent_revenue - previous_revenue AS revenue_change,
       100 * CAST(recent_revenue - previous_revenue AS DOUBLE) / nullif(CAST(previous_revenue AS DOUBLE), 0) AS growth_pct
FROM sums
