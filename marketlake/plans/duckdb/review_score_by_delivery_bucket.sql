, d AS (
    SELECT order_id,
           date_diff('day', CAST(order_purchase_timestamp AS DATE),
                     CAST(order_delivered_customer_date AS DATE)) AS delivery_days
    FROM t_shop_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
j AS (
    SELECT CASE WHEN d.delivery_days BETWEEN 0 AND 3 THEN '0-3 days'
                WHEN d.delivery_days BETWEEN 4 AND 7 THEN '4-7 days'
                WHEN d.delivery_days BETWEEN 8 AND 14 THEN '8-14 days'
                WHEN d.delivery_days BETWEEN 15 AND 30 THEN '15-30 days'
                ELSE '30+ days' END AS delivery_bucket,
           d.delivery_days, r.review_score
    FROM d JOIN t_order_reviews r ON d.order_id = r.order_id
    WHERE d.delivery_days >= 0
),
g AS (
    SELECT delivery_bucket, count(*) AS total_orders, sum(review_score) AS s,
           count(review_score) AS n, min(delivery_days) AS min_days, max(delivery_days) AS max_days
    FROM j GROUP BY delivery_bucket
)
SELECT delivery_bucket, CAST(total_orders AS BIGINT) AS total_orders,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(s) * ((2 * abs(s) * 1000 + n) // (2 * n)) AS DOUBLE) / 1000 END
           AS avg_review_score,
       CAST(min_days AS INTEGER) AS min_days, CAST(max_days AS INTEGER) AS max_days
FROM g ORDER BY min_days
