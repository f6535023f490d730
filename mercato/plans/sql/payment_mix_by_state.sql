p AS (SELECT p.*, c.customer_state FROM fact_payments p JOIN dim_customer c ON p.customer_key = c.customer_key),
st AS (SELECT customer_state, count(DISTINCT order_id) AS n FROM p GROUP BY customer_state)
SELECT g.customer_state, g.payment_type, g.total_orders, g.total_payment_value, 100.0 * g.total_orders / st.n AS order_share_pct
FROM (SELECT customer_state, payment_type, count(DISTINCT order_id) AS total_orders, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value
      FROM p GROUP BY customer_state, payment_type) g
JOIN st ON g.customer_state IS NOT DISTINCT FROM st.customer_state
