SELECT order_status, count(*) AS order_count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage
FROM fact_orders GROUP BY order_status
