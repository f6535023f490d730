g AS (SELECT payment_type, count(DISTINCT order_id) AS total_orders, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value
      FROM fact_payments GROUP BY payment_type)
SELECT payment_type, total_orders, total_payment_value, round(100.0 * total_orders / sum(total_orders) OVER (), 2) AS order_percentage FROM g
