om AS (SELECT order_id, sum(price) AS p, sum(freight_value) AS f FROM fact_order_items GROUP BY order_id),
pm AS (SELECT order_id, sum(payment_value) AS v FROM fact_payments GROUP BY order_id),
o AS (
    SELECT d.year, d.month_number, nullif(count(DISTINCT f.order_id), 0) AS total_orders,
           sum(om.p) AS p, sum(om.f) AS f, CAST(sum(pm.v) AS DECIMAL(20,2)) AS payment_revenue
    FROM fact_orders f JOIN dim_date d ON f.purchase_date_key = d.date_key
    LEFT JOIN om ON f.order_id = om.order_id LEFT JOIN pm ON f.order_id = pm.order_id
    GROUP BY d.year, d.month_number
),
i AS (
    SELECT d.year, d.month_number, CAST(sum(i.price) AS DECIMAL(20,2)) AS item_revenue, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight_total,
           nullif(count(DISTINCT i.order_id), 0) AS line_orders
    FROM fact_order_items i JOIN dim_date d ON i.shipping_limit_date_key = d.date_key
    GROUP BY d.year, d.month_number
),
cells AS (
    SELECT coalesce(o.year, i.year) AS year, coalesce(o.month_number, i.month_number) AS month_number, o.total_orders,
           CAST(CASE WHEN o.p IS NULL AND o.f IS NULL THEN NULL ELSE coalesce(o.p, 0) + coalesce(o.f, 0) END AS DECIMAL(21,2)) AS total_revenue,
           o.payment_revenue, i.item_revenue, i.freight_total,
           CAST(CASE WHEN i.item_revenue IS NULL AND i.freight_total IS NULL THEN NULL ELSE coalesce(i.item_revenue, 0) + coalesce(i.freight_total, 0) END AS DECIMAL(21,2)) AS item_freight_revenue,
           i.line_orders
    FROM o FULL JOIN i ON o.year = i.year AND o.month_number = i.month_number
)
SELECT CAST(year AS INTEGER) AS year, CAST(month_number AS INTEGER) AS month_number, total_orders, total_revenue,
       CAST(total_revenue AS DOUBLE) / nullif(total_orders, 0) AS aov,
       payment_revenue, item_revenue, freight_total, item_freight_revenue,
       CAST(item_freight_revenue AS DOUBLE) / nullif(line_orders, 0) AS avg_revenue_per_order,
       CAST(total_revenue AS DOUBLE) / nullif(CAST((SELECT sum(total_revenue) FROM cells) AS DOUBLE), 0) AS revenue_contribution
FROM cells
WHERE coalesce(CAST(total_orders AS DOUBLE), CAST(total_revenue AS DOUBLE), CAST(payment_revenue AS DOUBLE), CAST(item_revenue AS DOUBLE), CAST(freight_total AS DOUBLE)) IS NOT NULL
