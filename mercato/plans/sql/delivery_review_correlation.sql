p AS (
    SELECT CAST(f.delivery_days AS DOUBLE) AS d, CAST(r.review_score AS DOUBLE) AS s,
           f.delivered_customer_date_key AS dk, f.estimated_delivery_date_key AS ek
    FROM fact_reviews r JOIN fact_orders f ON r.order_id = f.order_id
    WHERE f.order_status = 'delivered' AND f.delivery_days IS NOT NULL
)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(d) > 0 AND var_pop(s) > 0 THEN corr(d, s) END AS correlation,
       avg(s) FILTER (WHERE dk > ek) AS avg_score_late,
       avg(s) FILTER (WHERE dk <= ek) AS avg_score_on_time
FROM p
