cats AS (
    SELECT DISTINCT i.order_id, p.product_category_name_en AS category
    FROM fact_order_items i LEFT JOIN dim_product p ON i.product_key = p.product_key
)
SELECT c.category, count(*) AS total_reviews, avg(CAST(r.review_score AS DOUBLE)) AS avg_review_score
FROM fact_reviews r JOIN cats c ON r.order_id = c.order_id GROUP BY c.category
