-- Silver tables and the star, rebuilt from the nine raw tables in plain SQL.
-- Used as the WITH body of each query's reference SQL.  {placeholders} are the
-- city rule chains, filled in from the shared rule tables.
geo_points AS (
    SELECT geolocation_zip_code_prefix AS zip,
           CASE WHEN regexp_full_match(geolocation_lat, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(geolocation_lng, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS lng,
           trim(geolocation_city, ' ') AS city,
           upper(trim(geolocation_state, ' ')) AS state
    FROM geolocation
),
geo_valid AS (
    SELECT * FROM geo_points
    WHERE zip BETWEEN 1000 AND 99999 AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
geo_city AS (
    SELECT zip, city FROM (
        SELECT zip, city, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city ASC NULLS FIRST) AS rn
        FROM geo_valid GROUP BY zip, city
    ) WHERE rn = 1
),
geo_state AS (
    SELECT zip, state FROM (
        SELECT zip, state, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, state ASC NULLS FIRST) AS rn
        FROM geo_valid GROUP BY zip, state
    ) WHERE rn = 1
),
geo_avg AS (
    SELECT zip, round(avg(lat), 6) AS lat, round(avg(lng), 6) AS lng FROM geo_valid GROUP BY zip
),
silver_geolocation AS (
    SELECT a.zip AS geolocation_zip_code_prefix,
           a.lat AS geolocation_lat,
           a.lng AS geolocation_lng,
           regexp_replace({geolocation_city_rules}, '(?i)sao', 'São', 'g') AS geolocation_city,
           s.state AS geolocation_state
    FROM geo_avg a
    LEFT JOIN geo_city c ON a.zip = c.zip
    LEFT JOIN geo_state s ON a.zip = s.zip
),
silver_category_translation AS (
    SELECT trim(column1, ' ') AS product_category_name, trim(column2, ' ') AS product_category_name_english
    FROM category_translation
    WHERE NOT (column1 = 'product_category_name' AND column2 = 'product_category_name_english')
),
silver_products AS (
    SELECT product_id, product_category_name, product_name_lenght,
           coalesce(product_description_lenght, 0) AS product_description_lenght,
           coalesce(product_photos_qty, 0) AS product_photos_qty,
           nullif(product_weight_g, 0) AS product_weight_g,
           nullif(product_length_cm, 0) AS product_length_cm,
           nullif(product_height_cm, 0) AS product_height_cm,
           nullif(product_width_cm, 0) AS product_width_cm
    FROM products
),
seller_clean AS (
    SELECT seller_id, seller_zip_code_prefix AS zip,
           {seller_city_rules} AS city,
           upper(trim(seller_state, ' ')) AS state
    FROM sellers
),
seller_vote AS (
    SELECT zip, city, state FROM (
        SELECT zip, city, state,
               row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city ASC NULLS FIRST, state ASC NULLS FIRST) AS rn
        FROM seller_clean WHERE zip IS NOT NULL GROUP BY zip, city, state
    ) WHERE rn = 1
),
seller_one AS (
    SELECT seller_id, zip FROM (
        SELECT seller_id, seller_zip_code_prefix AS zip,
               row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix ASC NULLS FIRST) AS rn
        FROM sellers
    ) WHERE rn = 1
),
silver_sellers AS (
    SELECT o.seller_id, o.zip AS seller_zip_code_prefix, v.city AS seller_city, v.state AS seller_state
    FROM seller_one o LEFT JOIN seller_vote v ON o.zip = v.zip
),
customer_clean AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip,
           {customer_city_rules} AS city,
           upper(trim(customer_state, ' ')) AS state
    FROM customers
),
customer_vote AS (
    SELECT customer_unique_id, zip, city, state FROM (
        SELECT customer_unique_id, zip, city, state,
               row_number() OVER (PARTITION BY customer_unique_id
                                  ORDER BY count(*) DESC, zip ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST) AS rn
        FROM customer_clean WHERE customer_unique_id IS NOT NULL
        GROUP BY customer_unique_id, zip, city, state
    ) WHERE rn = 1
),
silver_customers AS (
    SELECT c.customer_id, c.customer_unique_id, v.zip AS customer_zip_code_prefix,
           v.city AS customer_city, v.state AS customer_state
    FROM customers c LEFT JOIN customer_vote v ON c.customer_unique_id = v.customer_unique_id
),
orders_a AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp,
           CASE WHEN order_approved_at < order_purchase_timestamp THEN order_purchase_timestamp ELSE order_approved_at END AS order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM order_headers
),
orders_b AS (
    SELECT * REPLACE (CASE WHEN order_delivered_carrier_date < order_approved_at THEN order_approved_at ELSE order_delivered_carrier_date END AS order_delivered_carrier_date)
    FROM orders_a
),
orders_c AS (
    SELECT * REPLACE (CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN order_delivered_carrier_date ELSE order_delivered_customer_date END AS order_delivered_customer_date)
    FROM orders_b
),
silver_orders AS (
    SELECT * REPLACE (CASE WHEN order_estimated_delivery_date < order_approved_at THEN order_approved_at + INTERVAL 10 DAY ELSE order_estimated_delivery_date END AS order_estimated_delivery_date)
    FROM orders_c
),
silver_order_payments AS (
    SELECT order_id,
           CAST(row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential ASC NULLS FIRST, payment_type ASC NULLS FIRST,
                                   payment_installments ASC NULLS FIRST, payment_value ASC NULLS FIRST) AS INTEGER) AS payment_sequential,
           payment_type,
           CASE WHEN payment_type = 'credit_card' AND payment_installments = 0 THEN 1 ELSE payment_installments END AS payment_installments,
           payment_value
    FROM order_payments
),
silver_order_reviews AS (
    SELECT review_id, order_id, review_score,
           nullif(trim(review_comment_title, ' '), '') AS review_comment_title,
           nullif(trim(review_comment_message, ' '), '') AS review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_creation_date DESC NULLS LAST, order_id ASC NULLS FIRST,
                                     review_answer_timestamp ASC NULLS FIRST, review_score ASC NULLS FIRST,
                                     review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) AS rn
        FROM order_reviews
    ) WHERE rn = 1
),
silver_order_items AS (
    SELECT order_id,
           CAST(row_number() OVER (PARTITION BY order_id ORDER BY order_item_id ASC NULLS FIRST, product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST,
                                   shipping_limit_date ASC NULLS FIRST, price ASC NULLS FIRST, freight_value ASC NULLS FIRST) AS INTEGER) AS order_item_id,
           product_id, seller_id, shipping_limit_date, price, freight_value
    FROM order_items
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
           CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%B') AS month_name_full
    FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2016-01-01', DATE '2020-01-02', INTERVAL 1 DAY))
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY c.customer_unique_id ASC NULLS FIRST, c.customer_id ASC NULLS FIRST,
                                   c.customer_zip_code_prefix ASC NULLS FIRST, c.customer_city ASC NULLS FIRST,
                                   c.customer_state ASC NULLS FIRST) AS BIGINT) AS customer_key,
           c.customer_unique_id, c.customer_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
           g.geolocation_lat, g.geolocation_lng
    FROM silver_customers c LEFT JOIN silver_geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
),
dim_seller AS (
    SELECT CAST(row_number() OVER (ORDER BY s.seller_id ASC NULLS FIRST, s.seller_zip_code_prefix ASC NULLS FIRST,
                                   s.seller_city ASC NULLS FIRST, s.seller_state ASC NULLS FIRST) AS BIGINT) AS seller_key,
           s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state, g.geolocation_lat, g.geolocation_lng
    FROM silver_sellers s LEFT JOIN silver_geolocation g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix
),
category_names AS (
    SELECT rtrim(product_category_name, ' ') AS cat, min(product_category_name_english) AS english
    FROM silver_category_translation WHERE product_category_name IS NOT NULL
    GROUP BY rtrim(product_category_name, ' ')
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY p.product_id ASC NULLS FIRST, p.product_category_name ASC NULLS FIRST,
                                   p.product_name_lenght ASC NULLS FIRST, p.product_description_lenght ASC NULLS FIRST,
                                   p.product_photos_qty ASC NULLS FIRST, p.product_weight_g ASC NULLS FIRST,
                                   p.product_length_cm ASC NULLS FIRST, p.product_height_cm ASC NULLS FIRST,
                                   p.product_width_cm ASC NULLS FIRST) AS BIGINT) AS product_key,
           p.product_id, p.product_category_name, n.english AS product_category_name_en,
           p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
           p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM silver_products p LEFT JOIN category_names n ON rtrim(p.product_category_name, ' ') = n.cat
),
dim_geography AS (
    SELECT CAST(row_number() OVER (ORDER BY geolocation_zip_code_prefix) AS BIGINT) AS geography_key,
           geolocation_zip_code_prefix, geolocation_city, geolocation_state, geolocation_lat, geolocation_lng
    FROM silver_geolocation
),
fact_orders AS (
    SELECT o.order_id, c.customer_key,
           CASE WHEN CAST(o.order_purchase_timestamp AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-01-01' THEN CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) END AS purchase_date_key,
           CASE WHEN CAST(o.order_approved_at AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-01-01' THEN CAST(strftime(o.order_approved_at, '%Y%m%d') AS INTEGER) END AS approved_date_key,
           CASE WHEN CAST(o.order_delivered_customer_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-01-01' THEN CAST(strftime(o.order_delivered_customer_date, '%Y%m%d') AS INTEGER) END AS delivered_customer_date_key,
           CASE WHEN CAST(o.order_estimated_delivery_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-01-01' THEN CAST(strftime(o.order_estimated_delivery_date, '%Y%m%d') AS INTEGER) END AS estimated_delivery_date_key,
           o.order_status,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
           1 AS order_count
    FROM silver_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
),
fact_order_items AS (
    SELECT i.order_id, i.order_item_id, p.product_key, s.seller_key,
           CASE WHEN CAST(i.shipping_limit_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-01-01' THEN CAST(strftime(i.shipping_limit_date, '%Y%m%d') AS INTEGER) END AS shipping_limit_date_key,
           i.price, i.freight_value, 1 AS item_count
    FROM silver_order_items i
    LEFT JOIN dim_product p ON i.product_id = p.product_id
    LEFT JOIN dim_seller s ON i.seller_id = s.seller_id
),
order_customer AS (
    SELECT o.order_id, c.customer_key,
           CASE WHEN CAST(o.order_purchase_timestamp AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-01-01' THEN CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) END AS purchase_key
    FROM silver_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
),
fact_payments AS (
    SELECT p.order_id, p.payment_sequential, oc.customer_key, oc.purchase_key AS payment_date_key,
           p.payment_type, p.payment_installments, p.payment_value, 1 AS payment_count
    FROM silver_order_payments p LEFT JOIN order_customer oc ON p.order_id = oc.order_id
),
fact_reviews AS (
    SELECT r.review_id, r.order_id, oc.customer_key,
           CASE WHEN CAST(r.review_creation_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-01-01' THEN CAST(strftime(r.review_creation_date, '%Y%m%d') AS INTEGER) END AS review_creation_date_key,
           r.review_score, 1 AS review_count
    FROM silver_order_reviews r LEFT JOIN order_customer oc ON r.order_id = oc.order_id
),
order_value AS (
    SELECT order_id, sum(price + freight_value) AS order_value, count(*) AS lines
    FROM fact_order_items GROUP BY order_id
)
