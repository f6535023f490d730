placed AS (
    SELECT c.customer_unique_id, c.customer_state, h.order_id,
           row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY order_purchase_timestamp, h.order_id) AS n,
           count(*) OVER (PARTITION BY c.customer_unique_id) > 1 AS repeats
    FROM silver_orders h JOIN dim_customer c ON h.customer_id = c.customer_id
),
known AS (
    SELECT repeats, customer_state,
           CASE WHEN delivered_customer_date_key IS NULL THEN NULL
                WHEN delivered_customer_date_key > estimated_delivery_date_key THEN 'Late' ELSE 'On Time' END AS delivery,
           (SELECT CAST(min(review_score) AS VARCHAR) FROM fact_reviews r WHERE r.order_id = p.order_id) AS review_score,
           y.payment_type, d.product_category_name_en AS category
    FROM placed p JOIN fact_orders o ON p.order_id = o.order_id
    LEFT JOIN fact_payments y ON y.order_id = p.order_id AND y.payment_sequential = 1
    LEFT JOIN fact_order_items i ON i.order_id = p.order_id AND i.order_item_id = 1
    LEFT JOIN dim_product d ON i.product_key = d.product_key
    WHERE n = 1
),
pairs AS (
    SELECT 'delivery' AS factor, delivery AS factor_value, repeats FROM known
    UNION ALL SELECT 'review_score', review_score, repeats FROM known
    UNION ALL SELECT 'payment_type', payment_type, repeats FROM known
    UNION ALL SELECT 'category', category, repeats FROM known
    UNION ALL SELECT 'customer_state', customer_state, repeats FROM known
)
SELECT factor, factor_value, count(*) AS customers, count(*) FILTER (repeats) AS repeat_customers,
       100.0 * count(*) FILTER (repeats) / count(*) AS repeat_rate_pct,
       (100.0 * count(*) FILTER (repeats) / count(*)) / (SELECT nullif(100.0 * count(*) FILTER (repeats) / count(*), 0) FROM known) AS lift
FROM pairs GROUP BY 1, 2
