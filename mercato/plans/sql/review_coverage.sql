t AS (
    SELECT f.order_id, CASE WHEN r.order_id IS NOT NULL THEN 'Reviewed' ELSE 'No Review' END AS review_status
    FROM fact_orders f LEFT JOIN (SELECT DISTINCT order_id FROM fact_reviews) r ON f.order_id = r.order_id
),
g AS (SELECT review_status, count(DISTINCT order_id) AS total_orders FROM t GROUP BY review_status)
SELECT review_status, total_orders, round(100.0 * total_orders / sum(total_orders) OVER (), 2) AS percentage FROM g
