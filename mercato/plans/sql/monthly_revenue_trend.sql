SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month_number AS INTEGER) AS month_number,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(20,2)) AS monthly_revenue, count(DISTINCT i.order_id) AS monthly_orders
FROM fact_order_items i JOIN fact_orders f ON i.order_id = f.order_id JOIN dim_date d ON f.purchase_date_key = d.date_key
GROUP BY d.year, d.month_number
