shipment AS (
    SELECT i.order_id, s.seller_state, c.customer_state, any_value(o.delivery_days) AS days, sum(i.freight_value) AS freight,
           coalesce(any_value(o.delivered_customer_date_key > o.estimated_delivery_date_key), false) AS late,
           any_value(2 * 6371 * asin(sqrt(sin(radians(c.geolocation_lat - s.geolocation_lat) / 2) ^ 2
               + cos(radians(s.geolocation_lat)) * cos(radians(c.geolocation_lat)) * sin(radians(c.geolocation_lng - s.geolocation_lng) / 2) ^ 2))) AS km
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    JOIN dim_seller s ON i.seller_key = s.seller_key JOIN dim_customer c ON o.customer_key = c.customer_key
    WHERE o.order_status = 'delivered' AND o.delivered_customer_date_key IS NOT NULL
    GROUP BY i.order_id, i.seller_key, s.seller_state, c.customer_state
)
SELECT seller_state, customer_state, count(*) AS shipments, avg(km) AS avg_distance_km, avg(days) AS avg_delivery_days,
       100.0 * count(*) FILTER (late) / count(*) AS late_pct, sum(freight) AS freight_total,
       CAST(sum(freight) AS DOUBLE) / count(*) AS avg_freight
FROM shipment GROUP BY ALL
