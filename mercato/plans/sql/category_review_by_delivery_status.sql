order_categories AS (
    SELECT DISTINCT i.order_id, p.product_category_name_en AS category
    FROM fact_order_items i LEFT JOIN dim_product p ON i.product_key = p.product_key
)
SELECT c.category,
       CASE WHEN o.delivered_customer_date_key > o.estimated_delivery_date_key THEN 'Late' ELSE 'On Time' END AS delivery_status,
       count(*) AS total_reviews, avg(r.review_score) AS avg_review_score
FROM fact_reviews r JOIN fact_orders o ON r.order_id = o.order_id JOIN order_categories c ON r.order_id = c.order_id
WHERE o.delivered_customer_date_key IS NOT NULL
GROUP BY ALL
