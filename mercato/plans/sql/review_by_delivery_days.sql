SELECT f.delivery_days, CAST(trunc(sum(r.review_score) / count(r.review_score)) AS INTEGER) AS avg_review_score, count(*) AS total_reviews
FROM fact_reviews r JOIN fact_orders f ON r.order_id = f.order_id
WHERE f.delivery_days IS NOT NULL GROUP BY f.delivery_days
