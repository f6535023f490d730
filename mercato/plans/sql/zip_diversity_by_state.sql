SELECT 'customers' AS table_name, upper(trim(customer_state, ' ')) AS state, count(DISTINCT customer_zip_code_prefix) AS distinct_zips FROM customers GROUP BY 2
UNION ALL SELECT 'sellers', upper(trim(seller_state, ' ')), count(DISTINCT seller_zip_code_prefix) FROM sellers GROUP BY 2
UNION ALL SELECT 'geolocation', upper(trim(geolocation_state, ' ')), count(DISTINCT geolocation_zip_code_prefix) FROM geolocation GROUP BY 2
