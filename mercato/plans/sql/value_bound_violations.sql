SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'domain' AS rule, count(*) FILTER (WHERE upper(trim(customer_state, ' ')) NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) AS violations FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'domain' AS rule, count(*) FILTER (WHERE upper(trim(seller_state, ' ')) NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) AS violations FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'domain' AS rule, count(*) FILTER (WHERE upper(trim(geolocation_state, ' ')) NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) AS violations FROM geolocation
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'domain' AS rule, count(*) FILTER (WHERE order_status NOT IN ('created','approved','invoiced','processing','shipped','delivered','canceled','unavailable')) AS violations FROM order_headers
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 'domain' AS rule, count(*) FILTER (WHERE payment_type NOT IN ('credit_card','debit_card','boleto','voucher','not_defined','paypal')) AS violations FROM order_payments
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE product_name_lenght < 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE product_description_lenght < 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE product_photos_qty < 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE product_weight_g < 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE product_length_cm < 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE product_height_cm < 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE product_width_cm < 0) AS violations FROM products
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE freight_value < 0) AS violations FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE payment_installments < 0) AS violations FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'negative' AS rule, count(*) FILTER (WHERE payment_value < 0) AS violations FROM order_payments
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'below_one' AS rule, count(*) FILTER (WHERE order_item_id < 1) AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'nonpositive' AS rule, count(*) FILTER (WHERE price <= 0) AS violations FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'zero' AS rule, count(*) FILTER (WHERE product_name_lenght = 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'zero' AS rule, count(*) FILTER (WHERE product_description_lenght = 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'zero' AS rule, count(*) FILTER (WHERE product_photos_qty = 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'zero' AS rule, count(*) FILTER (WHERE product_weight_g = 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'zero' AS rule, count(*) FILTER (WHERE product_length_cm = 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'zero' AS rule, count(*) FILTER (WHERE product_height_cm = 0) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'zero' AS rule, count(*) FILTER (WHERE product_width_cm = 0) AS violations FROM products
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'zero' AS rule, count(*) FILTER (WHERE payment_value = 0) AS violations FROM order_payments
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'above' AS rule, count(*) FILTER (WHERE product_name_lenght > 200) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'above' AS rule, count(*) FILTER (WHERE product_description_lenght > 2000) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'above' AS rule, count(*) FILTER (WHERE product_photos_qty > 20) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'above' AS rule, count(*) FILTER (WHERE product_weight_g > 50000) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'above' AS rule, count(*) FILTER (WHERE product_length_cm > 500) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'above' AS rule, count(*) FILTER (WHERE product_height_cm > 500) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'above' AS rule, count(*) FILTER (WHERE product_width_cm > 500) AS violations FROM products
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'above' AS rule, count(*) FILTER (WHERE price > 5000) AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'above' AS rule, count(*) FILTER (WHERE freight_value > 500) AS violations FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'above' AS rule, count(*) FILTER (WHERE payment_installments > 24) AS violations FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'above' AS rule, count(*) FILTER (WHERE payment_value > 10000) AS violations FROM order_payments
