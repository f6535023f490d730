span AS (SELECT min(purchase_date_key) AS a, max(purchase_date_key) AS b FROM fact_orders),
days AS (
    SELECT date_key, full_date AS d, make_date(year(full_date), 4, 1) AS april, make_date(year(full_date), 5, 1) AS may,
           strftime(full_date, '%m-%d') AS md
    FROM dim_date, span WHERE date_key BETWEEN a AND b
),
flagged AS (
    SELECT date_key,
           CASE WHEN md = '01-01' THEN 'New Year' WHEN md = strftime(april - 46, '%m-%d') THEN 'Carnaval Monday'
                WHEN md = strftime(april - 47, '%m-%d') THEN 'Carnaval Tuesday' WHEN md = '03-30' THEN 'Good Friday'
                WHEN md = '04-21' THEN 'Tiradentes' WHEN md = '05-01' THEN 'Work Day' WHEN md = '09-07' THEN 'Independence Day'
                WHEN md = '10-12' THEN 'Children’s Day' WHEN md = '11-02' THEN 'Finados' WHEN md = '11-15' THEN 'Proclamation Day'
                WHEN md = '12-25' THEN 'Christmas' END AS holiday_name,
           month(d) = 11 AND dayofweek(d) = 5 AND day(d) BETWEEN 22 AND 28 AS is_black_friday,
           d = may + CAST(CASE dayofweek(may) WHEN 0 THEN 7 ELSE 7 + (13 - dayofweek(may)) % 7 END AS INT) AS is_mothers_day,
           md = '06-12' AS is_valentines_day, md = '10-12' AS is_childrens_day, md = '03-15' AS is_consumers_day
    FROM days
),
named AS (
    SELECT date_key, holiday_name AS special_day FROM flagged WHERE holiday_name IS NOT NULL
    UNION ALL SELECT date_key, 'is_black_friday' FROM flagged WHERE is_black_friday
    UNION ALL SELECT date_key, 'is_mothers_day' FROM flagged WHERE is_mothers_day
    UNION ALL SELECT date_key, 'is_valentines_day' FROM flagged WHERE is_valentines_day
    UNION ALL SELECT date_key, 'is_childrens_day' FROM flagged WHERE is_childrens_day
    UNION ALL SELECT date_key, 'is_consumers_day' FROM flagged WHERE is_consumers_day
),
every AS (SELECT * FROM named UNION ALL SELECT date_key, 'ordinary' FROM days WHERE date_key NOT IN (SELECT date_key FROM named)),
sold AS (
    SELECT o.purchase_date_key AS date_key, count(DISTINCT o.order_id) AS orders, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS value
    FROM fact_orders o LEFT JOIN fact_order_items i ON o.order_id = i.order_id GROUP BY 1
),
sums AS (
    SELECT special_day, count(*) AS days, coalesce(sum(orders), 0) AS total_orders, coalesce(sum(value), 0) AS total_revenue
    FROM every LEFT JOIN sold USING (date_key) GROUP BY 1
)
SELECT *, total_orders / days AS orders_per_day, CAST(total_revenue AS DOUBLE) / days AS revenue_per_day,
       (total_orders / days) / (SELECT nullif(total_orders / days, 0) FROM sums WHERE special_day = 'ordinary') AS order_lift
FROM sums
