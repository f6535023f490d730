paid AS (SELECT order_id, sum(payment_value) AS paid FROM fact_payments GROUP BY order_id)
SELECT p.order_id, CAST(p.paid AS DECIMAL(20,2)) AS total_payment_value, CAST(v.order_value AS DECIMAL(20,2)) AS order_value,
       CAST(p.paid - v.order_value AS DECIMAL(21,2)) AS payment_difference
FROM paid p JOIN order_value v ON p.order_id = v.order_id
WHERE abs(p.paid - v.order_value) > 0.01
