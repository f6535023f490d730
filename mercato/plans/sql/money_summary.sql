SELECT (SELECT min(price) FROM fact_order_items) AS min_price,
       (SELECT max(price) FROM fact_order_items) AS max_price,
       (SELECT avg(CAST(price AS DOUBLE)) FROM fact_order_items) AS avg_price,
       (SELECT min(freight_value) FROM fact_order_items) AS min_freight,
       (SELECT max(freight_value) FROM fact_order_items) AS max_freight,
       (SELECT min(payment_value) FROM fact_payments) AS min_payment,
       (SELECT max(payment_value) FROM fact_payments) AS max_payment,
       (SELECT avg(CAST(payment_value AS DOUBLE)) FROM fact_payments) AS avg_payment
