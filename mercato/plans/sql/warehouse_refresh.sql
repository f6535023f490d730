SELECT * FROM (
SELECT 'bronze' AS layer, 'order_headers' AS table_name, count(*) AS row_count FROM order_headers
UNION ALL SELECT 'bronze' AS layer, 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'bronze' AS layer, 'geolocation' AS table_name, count(*) AS row_count FROM geolocation
UNION ALL SELECT 'bronze' AS layer, 'order_items' AS table_name, count(*) AS row_count FROM order_items
UNION ALL SELECT 'bronze' AS layer, 'order_payments' AS table_name, count(*) AS row_count FROM order_payments
UNION ALL SELECT 'bronze' AS layer, 'order_reviews' AS table_name, count(*) AS row_count FROM order_reviews
UNION ALL SELECT 'bronze' AS layer, 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'bronze' AS layer, 'sellers' AS table_name, count(*) AS row_count FROM sellers
UNION ALL SELECT 'bronze' AS layer, 'category_translation' AS table_name, count(*) AS row_count FROM category_translation
UNION ALL SELECT 'silver', 'silver_geolocation', count(*) FROM silver_geolocation
UNION ALL SELECT 'silver', 'silver_category_translation', count(*) FROM silver_category_translation
UNION ALL SELECT 'silver', 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'silver_sellers', count(*) FROM silver_sellers
UNION ALL SELECT 'silver', 'silver_customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'silver_orders', count(*) FROM silver_orders
UNION ALL SELECT 'silver', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'silver', 'silver_order_payments', count(*) FROM silver_order_payments
UNION ALL SELECT 'silver', 'silver_order_reviews', count(*) FROM silver_order_reviews
UNION ALL SELECT 'silver', 'silver_order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'gold', 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'gold', 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'gold', 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'gold', 'fact_order_items', count(*) FROM fact_order_items
UNION ALL SELECT 'gold', 'fact_payments', count(*) FROM fact_payments
UNION ALL SELECT 'gold', 'fact_reviews', count(*) FROM fact_reviews
UNION ALL SELECT 'stored', 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'stored', 'fact_order_items', count(*) FROM fact_order_items
)
