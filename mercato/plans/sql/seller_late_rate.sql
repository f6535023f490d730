pairs AS (
    SELECT DISTINCT f.order_id, i.seller_key,
           CASE WHEN f.delivered_customer_date_key > f.estimated_delivery_date_key THEN 1 ELSE 0 END AS is_late
    FROM fact_orders f JOIN fact_order_items i ON f.order_id = i.order_id
    WHERE f.delivered_customer_date_key IS NOT NULL
)
SELECT s.seller_id, count(*) AS total_orders, CAST(sum(p.is_late) AS BIGINT) AS late_orders,
       round(100.0 * sum(p.is_late) / count(*), 2) AS late_delivery_percentage
FROM pairs p JOIN dim_seller s ON p.seller_key = s.seller_key GROUP BY s.seller_id
