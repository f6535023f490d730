it AS (SELECT order_id, order_item_id AS n FROM order_items WHERE order_item_id IS NOT NULL),
pt AS (SELECT order_id, payment_sequential AS n FROM order_payments WHERE payment_sequential IS NOT NULL),
itp AS (SELECT n, row_number() OVER (PARTITION BY order_id ORDER BY n) AS pos FROM it),
itg AS (SELECT n, lead(n) OVER (PARTITION BY order_id ORDER BY n) AS nx FROM it),
ptg AS (SELECT n, lead(n) OVER (PARTITION BY order_id ORDER BY n) AS nx FROM pt)
SELECT 'order_items' AS table_name, 'position' AS rule, (SELECT count(*) FROM itp WHERE pos <> n) AS violations
UNION ALL SELECT 'order_items', 'start', (SELECT count(*) FROM (SELECT order_id FROM it GROUP BY order_id HAVING min(n) <> 1))
UNION ALL SELECT 'order_items', 'gap', (SELECT count(*) FROM itg WHERE nx IS NOT NULL AND nx - n <> 1)
UNION ALL SELECT 'order_payments', 'start', (SELECT count(*) FROM (SELECT order_id FROM pt GROUP BY order_id HAVING min(n) <> 1))
UNION ALL SELECT 'order_payments', 'gap', (SELECT count(*) FROM ptg WHERE nx IS NOT NULL AND nx - n <> 1)
