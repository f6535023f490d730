cat AS (
    SELECT product_category_name_en AS category,
           avg(CAST(CAST(product_length_cm AS BIGINT) * product_width_cm * product_height_cm AS DOUBLE)) AS avg_product_volume,
           avg(CAST(product_weight_g AS DOUBLE)) AS avg_product_weight
    FROM dim_product GROUP BY product_category_name_en
),
l AS (
    SELECT p.product_category_name_en AS category, i.order_id, i.price, i.freight_value,
           i.order_id IN (SELECT order_id FROM fact_orders) AS known
    FROM fact_order_items i JOIN dim_product p ON i.product_key = p.product_key
),
s AS (
    SELECT category, sum(price) FILTER (WHERE known) AS kp, sum(freight_value) FILTER (WHERE known) AS kf,
           nullif(count(*), 0) AS items_sold, sum(price) AS p, sum(freight_value) AS f, count(DISTINCT order_id) AS orders
    FROM l GROUP BY category
),
c AS (
    SELECT cat.category, cat.avg_product_volume, cat.avg_product_weight, s.items_sold, s.p, s.f, s.orders,
           CAST(CASE WHEN s.kp IS NULL AND s.kf IS NULL THEN NULL ELSE coalesce(s.kp, 0) + coalesce(s.kf, 0) END AS DECIMAL(21,2)) AS revenue,
           CAST(CASE WHEN s.p IS NULL AND s.f IS NULL THEN NULL ELSE coalesce(s.p, 0) + coalesce(s.f, 0) END AS DECIMAL(21,2)) AS item_freight_revenue
    FROM cat LEFT JOIN s ON cat.category IS NOT DISTINCT FROM s.category
)
SELECT category,
       CASE WHEN revenue IS NOT NULL AND dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) <= 5 THEN revenue END AS revenue_top_n,
       items_sold,
       CAST(f AS DOUBLE) / nullif(items_sold, 0) AS avg_freight_cost,
       CAST(p AS DOUBLE) / nullif(items_sold, 0) AS avg_item_price,
       CAST(items_sold AS DOUBLE) / nullif(orders, 0) AS avg_items_per_order,
       avg_product_volume, avg_product_weight,
       CASE WHEN items_sold > 0 THEN 1 ELSE 0 END AS has_items,
       CASE WHEN revenue > 0 THEN 1 ELSE 0 END AS has_revenue,
       CAST(items_sold AS DOUBLE) / nullif((SELECT count(*) FROM fact_order_items), 0) AS items_share,
       item_freight_revenue,
       CAST(item_freight_revenue AS DOUBLE) / nullif(CAST(sum(item_freight_revenue) OVER () AS DOUBLE), 0) AS revenue_share,
       CAST(item_freight_revenue AS DOUBLE) / nullif(avg_product_weight / 1000.0, 0) AS revenue_per_kg
FROM c
