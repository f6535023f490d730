SELECT s.seller_id, count(DISTINCT f.order_id) AS total_orders,
       CAST(trunc(sum(f.delivery_days) / count(f.delivery_days)) AS INTEGER) AS avg_delivery_days
FROM fact_orders f JOIN fact_order_items i ON f.order_id = i.order_id JOIN dim_seller s ON i.seller_key = s.seller_key
WHERE f.delivery_days IS NOT NULL GROUP BY s.seller_id
