SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month_number AS INTEGER) AS month_number, p.payment_type,
       CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS monthly_payment_value, count(DISTINCT p.order_id) AS monthly_orders
FROM fact_payments p JOIN dim_date d ON p.payment_date_key = d.date_key
GROUP BY d.year, d.month_number, p.payment_type
