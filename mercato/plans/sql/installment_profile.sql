SELECT payment_installments, count(DISTINCT order_id) AS total_orders, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value,
       avg(CAST(payment_value AS DOUBLE)) AS avg_payment_value
FROM fact_payments GROUP BY payment_installments
