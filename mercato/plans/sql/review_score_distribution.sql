SELECT review_score, count(*) AS total_reviews, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage
FROM fact_reviews GROUP BY review_score
