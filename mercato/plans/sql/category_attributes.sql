sold AS (SELECT i.*, p.* EXCLUDE (product_key) FROM fact_order_items i JOIN dim_product p ON i.product_key = p.product_key WHERE i.order_id IN (SELECT order_id FROM fact_orders))
SELECT product_category_name_en AS category,
       CAST(trunc(sum(product_weight_g) / count(product_weight_g)) AS INTEGER) AS avg_weight_g,
       CAST(trunc(sum(product_length_cm) / count(product_length_cm)) AS INTEGER) AS avg_length_cm,
       CAST(trunc(sum(product_height_cm) / count(product_height_cm)) AS INTEGER) AS avg_height_cm,
       CAST(trunc(sum(product_width_cm) / count(product_width_cm)) AS INTEGER) AS avg_width_cm,
       CAST(trunc(sum(product_photos_qty) / count(product_photos_qty)) AS INTEGER) AS avg_photos,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM sold GROUP BY product_category_name_en
