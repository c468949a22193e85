-- Reads the raw tables as given (no cleaning).
SELECT 'shop_orders' AS table_name,
       CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'customers' AS table_name,
       CAST((SELECT count(*) FROM customers) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'order_items' AS table_name,
       CAST((SELECT count(*) FROM order_items) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_items) d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'order_payments' AS table_name,
       CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM order_payments) d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'order_reviews' AS table_name,
       CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT review_id, order_id FROM (SELECT DISTINCT * FROM order_reviews) d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'products' AS table_name,
       CAST((SELECT count(*) FROM products) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'sellers' AS table_name,
       CAST((SELECT count(*) FROM sellers) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers) d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'geolocation' AS table_name,
       CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM geolocation) d WHERE false)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'category_translation' AS table_name,
       CAST((SELECT count(*) FROM category_translation) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM category_translation) d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
