SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month_number AS INTEGER) AS month_number,
       CAST(trunc(sum(r.review_score) / count(r.review_score)) AS INTEGER) AS avg_review_score, count(*) AS total_reviews
FROM fact_reviews r JOIN dim_date d ON r.review_creation_date_key = d.date_key
GROUP BY d.year, d.month_number
