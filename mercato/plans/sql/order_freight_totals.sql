SELECT order_id, count(*) AS item_count, sum(freight_value) AS total_freight, max(freight_value) AS max_item_freight
FROM order_items GROUP BY order_id
