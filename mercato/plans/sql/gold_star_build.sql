SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_seller' AS table_name, count(*) AS row_count FROM dim_seller
UNION ALL SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_geography' AS table_name, count(*) AS row_count FROM dim_geography
UNION ALL SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact_orders
UNION ALL SELECT 'fact_order_items' AS table_name, count(*) AS row_count FROM fact_order_items
UNION ALL SELECT 'fact_payments' AS table_name, count(*) AS row_count FROM fact_payments
UNION ALL SELECT 'fact_reviews' AS table_name, count(*) AS row_count FROM fact_reviews
