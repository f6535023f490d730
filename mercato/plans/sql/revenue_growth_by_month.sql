m AS (
    SELECT d.year * 12 + d.month_number - 1 AS ym,
           CAST(sum(i.price) + 0 AS DECIMAL(21,2)) AS p, CAST(sum(i.freight_value) AS DECIMAL(21,2)) AS f
    FROM fact_orders o JOIN dim_date d ON o.purchase_date_key = d.date_key JOIN fact_order_items i ON o.order_id = i.order_id
    GROUP BY 1
),
r AS (
    SELECT ym, CAST(CASE WHEN p IS NULL AND f IS NULL THEN NULL ELSE coalesce(p, 0) + coalesce(f, 0) END AS DECIMAL(21,2)) AS rev FROM m
),
months AS (SELECT DISTINCT year * 12 + month_number - 1 AS ym FROM dim_date)
SELECT CAST(mo.ym // 12 AS INTEGER) AS year, CAST(mo.ym % 12 + 1 AS INTEGER) AS month_number,
       cur.rev AS total_revenue, prev.rev AS revenue_prev_month,
       CAST(coalesce(cur.rev, 0) - prev.rev AS DOUBLE) / nullif(CAST(prev.rev AS DOUBLE), 0) AS revenue_mom
FROM months mo LEFT JOIN r cur ON cur.ym = mo.ym LEFT JOIN r prev ON prev.ym = mo.ym - 1
WHERE cur.rev IS NOT NULL OR prev.rev IS NOT NULL
