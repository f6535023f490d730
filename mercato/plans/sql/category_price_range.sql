SELECT p.product_category_name_en AS category, count(*) AS items_sold, avg(CAST(i.price AS DOUBLE)) AS avg_price,
       min(i.price) AS min_price, max(i.price) AS max_price
FROM fact_order_items i JOIN dim_product p ON i.product_key = p.product_key
GROUP BY p.product_category_name_en
