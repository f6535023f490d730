SELECT min(delivery_days) AS min_delivery_days, max(delivery_days) AS max_delivery_days,
       CAST(trunc(sum(delivery_days) / count(delivery_days)) AS INTEGER) AS avg_delivery_days
FROM fact_orders WHERE delivery_days IS NOT NULL
