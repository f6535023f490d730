visits AS (
    SELECT customer_unique_id AS person, customer_zip_code_prefix AS zip, order_purchase_timestamp AS moment, order_id
    FROM order_headers JOIN customers USING (customer_id) WHERE customer_zip_code_prefix IS NOT NULL
),
marked AS (SELECT *, zip IS DISTINCT FROM lag(zip) OVER (PARTITION BY person ORDER BY moment, order_id) AS moved FROM visits),
numbered AS (SELECT *, sum(moved::INT) OVER (PARTITION BY person ORDER BY moment, order_id ROWS UNBOUNDED PRECEDING) AS stay FROM marked),
stays AS (SELECT person, stay, min(zip) AS zip, min(moment) AS valid_from, count(*) AS order_count FROM numbered GROUP BY ALL)
SELECT person AS customer_unique_id, CAST(stay AS INT) AS stay_number, zip AS customer_zip_code_prefix, valid_from,
       lead(valid_from) OVER (PARTITION BY person ORDER BY stay) AS valid_to, order_count
FROM stays
