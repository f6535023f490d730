t AS (SELECT CASE WHEN delivered_customer_date_key > estimated_delivery_date_key THEN 'Late' ELSE 'On Time' END AS delivery_status
      FROM fact_orders WHERE delivered_customer_date_key IS NOT NULL)
SELECT delivery_status, count(*) AS total_orders, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage FROM t GROUP BY delivery_status
