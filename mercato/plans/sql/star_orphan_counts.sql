SELECT
    (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key)) AS orphan_orders,
    (SELECT count(*) FROM fact_orders WHERE customer_key IS NULL) AS orders_without_customer,
    (SELECT count(*) FROM fact_order_items i WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = i.product_key)) AS orphan_order_items,
    (SELECT count(*) FROM fact_order_items i WHERE NOT EXISTS (SELECT 1 FROM dim_seller s WHERE s.seller_key = i.seller_key)) AS orphan_sellers
