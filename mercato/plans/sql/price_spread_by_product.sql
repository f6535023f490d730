SELECT product_id, count(*) AS lines, count(DISTINCT price) AS distinct_prices, min(price) AS min_price, max(price) AS max_price
FROM order_items GROUP BY product_id HAVING count(DISTINCT price) > 1
