baskets AS (
    SELECT DISTINCT i.order_id, p.product_category_name_en AS category
    FROM fact_order_items i JOIN dim_product p ON i.product_key = p.product_key
    WHERE p.product_category_name_en IS NOT NULL
),
alone AS (SELECT category, count(*) AS orders FROM baskets GROUP BY category),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category GROUP BY ALL
)
SELECT category_a, category_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together / a.orders AS share_of_a, orders_together / b.orders AS share_of_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN alone a ON a.category = category_a JOIN alone b ON b.category = category_b
