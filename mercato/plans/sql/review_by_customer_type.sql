reviewed AS (
    SELECT f.order_id, c.customer_unique_id FROM fact_orders f JOIN dim_customer c ON f.customer_key = c.customer_key
    WHERE f.order_id IN (SELECT order_id FROM fact_reviews)
),
typed AS (
    SELECT order_id, CASE WHEN count(*) OVER (PARTITION BY customer_unique_id) = 1 THEN 'One-Time' ELSE 'Repeat' END AS customer_type
    FROM reviewed
)
SELECT t.customer_type, CAST(trunc(sum(r.review_score) / count(r.review_score)) AS INTEGER) AS avg_review_score, count(*) AS total_reviews
FROM fact_reviews r JOIN typed t ON r.order_id = t.order_id GROUP BY t.customer_type
