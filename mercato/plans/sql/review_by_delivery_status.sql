SELECT CASE WHEN f.delivered_customer_date_key > f.estimated_delivery_date_key THEN 'Late' ELSE 'On Time' END AS delivery_status,
       CAST(trunc(sum(r.review_score) / count(r.review_score)) AS INTEGER) AS avg_review_score, count(*) AS total_reviews
FROM fact_reviews r JOIN fact_orders f ON r.order_id = f.order_id
WHERE f.delivered_customer_date_key IS NOT NULL GROUP BY 1
