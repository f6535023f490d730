SELECT
    (SELECT min(d.full_date) FROM fact_orders f JOIN dim_date d ON f.purchase_date_key = d.date_key) AS first_order_date,
    (SELECT max(d.full_date) FROM fact_orders f JOIN dim_date d ON f.purchase_date_key = d.date_key) AS last_order_date,
    (SELECT count(DISTINCT order_id) FROM fact_orders) AS distinct_orders,
    (SELECT count(DISTINCT customer_key) FROM fact_orders) AS distinct_customers,
    (SELECT count(DISTINCT product_key) FROM fact_order_items) AS distinct_products,
    (SELECT count(DISTINCT seller_key) FROM fact_order_items) AS distinct_sellers,
    (SELECT count(DISTINCT product_key) FROM fact_order_items WHERE order_id IN (SELECT order_id FROM fact_orders)) AS total_products_in_orders,
    (SELECT count(DISTINCT seller_key) FROM fact_order_items WHERE order_id IN (SELECT order_id FROM fact_orders)) AS total_sellers_in_orders,
    (SELECT count(DISTINCT customer_unique_id) FROM dim_customer) AS unique_customers,
    (SELECT count(*) FROM fact_orders WHERE delivered_customer_date_key > estimated_delivery_date_key) AS late_orders
