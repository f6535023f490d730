lines AS (
    SELECT date_trunc('month', strptime(CAST(o.purchase_date_key AS VARCHAR), '%Y%m%d'))::DATE AS sales_month, c.customer_state,
           p.product_category_name_en AS category, i.order_id, c.customer_unique_id, i.price, i.freight_value
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    LEFT JOIN dim_customer c ON o.customer_key = c.customer_key LEFT JOIN dim_product p ON i.product_key = p.product_key
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(sales_month) = 0 THEN 'sales_month' END,
                                 CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                                 CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'total') AS grouping_level,
       sales_month, customer_state, category, count(*) AS total_items, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS total_customers, sum(price) AS item_revenue, sum(freight_value) AS freight_total
FROM lines GROUP BY CUBE (sales_month, customer_state, category)
