SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact_orders
UNION ALL SELECT 'fact_order_items' AS table_name, count(*) AS row_count FROM fact_order_items
