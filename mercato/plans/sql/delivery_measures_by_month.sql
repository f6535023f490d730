o AS (
    SELECT d.year, d.month_number,
           avg(CAST(f.delivery_days AS DOUBLE)) AS avg_delivery_days,
           nullif(count(DISTINCT f.order_id), 0) AS orders_placed,
           nullif(count(DISTINCT f.order_id) FILTER (WHERE f.order_status = 'delivered'), 0) AS delivered_orders,
           nullif(count(DISTINCT f.order_id) FILTER (WHERE f.order_status = 'canceled'), 0) AS canceled_orders,
           nullif(count(*) FILTER (WHERE f.order_status = 'delivered' AND coalesce(f.delivered_customer_date_key, 0) > coalesce(f.estimated_delivery_date_key, 0)), 0) AS late_orders,
           nullif(count(*) FILTER (WHERE f.order_status = 'delivered' AND coalesce(f.delivered_customer_date_key, 0) <= coalesce(f.estimated_delivery_date_key, 0)), 0) AS on_time_orders
    FROM fact_orders f JOIN dim_date d ON f.purchase_date_key = d.date_key
    GROUP BY d.year, d.month_number
),
i AS (
    SELECT d.year, d.month_number, nullif(count(*), 0) AS items_sold, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS shipping_total
    FROM fact_order_items i JOIN dim_date d ON i.shipping_limit_date_key = d.date_key
    GROUP BY d.year, d.month_number
)
SELECT CAST(coalesce(o.year, i.year) AS INTEGER) AS year, CAST(coalesce(o.month_number, i.month_number) AS INTEGER) AS month_number,
       o.avg_delivery_days, o.orders_placed, o.delivered_orders, o.canceled_orders, o.late_orders, o.on_time_orders,
       CASE WHEN o.delivered_orders > 0 THEN CAST(o.on_time_orders AS DOUBLE) / o.delivered_orders ELSE 0.0 END AS on_time_rate,
       CASE WHEN o.orders_placed > 0 THEN CAST(o.delivered_orders AS DOUBLE) / o.orders_placed ELSE 0.0 END AS fulfillment_rate,
       i.items_sold, i.shipping_total,
       CASE WHEN o.orders_placed > 0 THEN CAST(i.items_sold AS DOUBLE) / o.orders_placed ELSE 0.0 END AS items_per_placed_order,
       CASE WHEN o.orders_placed > 0 THEN CAST(i.shipping_total AS DOUBLE) / o.orders_placed ELSE 0.0 END AS shipping_per_order
FROM o FULL JOIN i ON o.year = i.year AND o.month_number = i.month_number
