SELECT * FROM silver_order_reviews
