-- Trusted forms of the raw tables: blank-key rows dropped (NULL, or only U+0020 spaces),
-- review date text parsed by its three accepted layouts, repeated rows kept.
WITH
t_shop_orders AS (
    SELECT * FROM shop_orders
    WHERE order_id IS NOT NULL AND trim(order_id, ' ') <> ''
      AND customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
),
t_customers AS (
    SELECT * FROM customers WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
),
t_order_items AS (
    SELECT * FROM order_items
    WHERE order_id IS NOT NULL AND trim(order_id, ' ') <> ''
      AND product_id IS NOT NULL AND trim(product_id, ' ') <> ''
),
t_order_payments AS (
    SELECT * FROM order_payments WHERE order_id IS NOT NULL AND trim(order_id, ' ') <> ''
),
t_order_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(review_creation_date, '%Y-%m-%d'),
                    try_strptime(review_creation_date, '%Y-%m-%dT%H:%M:%S')) AS review_creation_date,
           coalesce(try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(review_answer_timestamp, '%Y-%m-%d'),
                    try_strptime(review_answer_timestamp, '%Y-%m-%dT%H:%M:%S')) AS review_answer_timestamp
    FROM order_reviews
    WHERE review_id IS NOT NULL AND trim(review_id, ' ') <> ''
      AND order_id IS NOT NULL AND trim(order_id, ' ') <> ''
),
t_products AS (
    SELECT * FROM products WHERE product_id IS NOT NULL AND trim(product_id, ' ') <> ''
),
t_sellers AS (
    SELECT * FROM sellers WHERE seller_id IS NOT NULL AND trim(seller_id, ' ') <> ''
),
t_geolocation AS (
    SELECT * FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND trim(geolocation_zip_code_prefix, ' ') <> ''
),
t_category_translation AS (
    SELECT * FROM category_translation
    WHERE product_category_name IS NOT NULL AND trim(product_category_name, ' ') <> ''
),
t_product_categories AS (
    SELECT p.product_id, tr.product_category_name_english AS category
    FROM t_products p JOIN t_category_translation tr
      ON p.product_category_name = tr.product_category_name
)
