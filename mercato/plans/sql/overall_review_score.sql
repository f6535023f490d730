SELECT count(*) AS total_reviews, avg(CAST(review_score AS DOUBLE)) AS avg_review_score FROM fact_reviews
