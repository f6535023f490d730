SELECT 'order_headers' AS child_table, 'customer_id' AS child_column, (SELECT count(*) FROM order_headers c WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS orphan_rows
UNION ALL SELECT 'order_items', 'order_id', (SELECT count(*) FROM order_items c WHERE NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id))
UNION ALL SELECT 'order_items', 'product_id', (SELECT count(*) FROM order_items c WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id))
UNION ALL SELECT 'order_items', 'seller_id', (SELECT count(*) FROM order_items c WHERE NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id))
UNION ALL SELECT 'order_payments', 'order_id', (SELECT count(*) FROM order_payments c WHERE NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id))
UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', (SELECT count(*) FROM sellers c WHERE NOT EXISTS (SELECT 1 FROM silver_geolocation p WHERE p.geolocation_zip_code_prefix = c.seller_zip_code_prefix))
UNION ALL SELECT 'products', 'product_category_name', (SELECT count(*) FROM products c WHERE NOT EXISTS (SELECT 1 FROM silver_category_translation p WHERE trim(p.product_category_name, ' ') = trim(c.product_category_name, ' ')))
