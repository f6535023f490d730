sent AS (
    SELECT i.order_id, i.seller_id, max(i.shipping_limit_date) AS due FROM silver_order_items i GROUP BY ALL
),
counted AS (
    SELECT s.seller_id, d.seller_state, s.due, h.order_approved_at AS approved, h.order_delivered_carrier_date AS shipped,
           h.order_delivered_customer_date AS arrived,
           coalesce(o.delivered_customer_date_key > o.estimated_delivery_date_key, false) AS late
    FROM sent s JOIN fact_orders o ON s.order_id = o.order_id JOIN silver_orders h ON s.order_id = h.order_id
    JOIN dim_seller d ON s.seller_id = d.seller_id
    WHERE o.order_status = 'delivered' AND o.delivered_customer_date_key IS NOT NULL
)
SELECT seller_id, seller_state, count(*) AS shipments, count(*) FILTER (late) AS late_shipments,
       count(*) FILTER (late AND shipped > due) AS late_by_seller, count(*) FILTER (late AND shipped <= due) AS late_by_carrier,
       count(*) FILTER (late AND (shipped IS NULL OR due IS NULL)) AS late_unexplained,
       avg(epoch(shipped - approved) / 86400.0) AS avg_handling_days, avg(epoch(arrived - shipped) / 86400.0) AS avg_transit_days
FROM counted GROUP BY ALL
