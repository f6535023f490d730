sold AS (SELECT i.*, p.* EXCLUDE (product_key) FROM fact_order_items i JOIN dim_product p ON i.product_key = p.product_key WHERE i.order_id IN (SELECT order_id FROM fact_orders))
SELECT product_category_name_en AS category, CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold
FROM sold GROUP BY product_category_name_en
