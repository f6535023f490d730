SELECT 'key_repeat' AS "check", 'dim_customer' AS table_name, (SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY customer_key HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'key_repeat', 'dim_seller', (SELECT count(*) FROM (SELECT seller_key FROM dim_seller GROUP BY seller_key HAVING count(*) > 1))
UNION ALL SELECT 'key_repeat', 'dim_product', (SELECT count(*) FROM (SELECT product_key FROM dim_product GROUP BY product_key HAVING count(*) > 1))
UNION ALL SELECT 'key_repeat', 'dim_date', (SELECT count(*) FROM (SELECT date_key FROM dim_date GROUP BY date_key HAVING count(*) > 1))
UNION ALL SELECT 'fact_link', 'fact_orders', (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key) OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.purchase_date_key))
UNION ALL SELECT 'fact_link', 'fact_order_items', (SELECT count(*) FROM fact_order_items f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key) OR NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_key = f.seller_key))
UNION ALL SELECT 'fact_link', 'fact_payments', (SELECT count(*) FROM fact_payments f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key) OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.payment_date_key))
UNION ALL SELECT 'fact_link', 'fact_reviews', (SELECT count(*) FROM fact_reviews f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key) OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.review_creation_date_key))
