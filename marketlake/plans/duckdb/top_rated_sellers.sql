, j AS (
    SELECT i.seller_id, s.seller_city, s.seller_state, i.price, o.order_id, r.review_score
    FROM t_shop_orders o
    JOIN t_order_items i ON o.order_id = i.order_id
    JOIN t_order_reviews r ON o.order_id = r.order_id
    JOIN t_sellers s ON i.seller_id = s.seller_id
    WHERE o.order_status = 'delivered'
),
g AS (
    SELECT seller_id, seller_city, seller_state,
           sum(CAST(round(price * 100) AS BIGINT)) AS rev,
           count(DISTINCT order_id) AS total_orders,
           sum(review_score) AS s, count(review_score) AS n
    FROM j GROUP BY seller_id, seller_city, seller_state
    HAVING count(DISTINCT order_id) >= 50
)
SELECT seller_id, seller_city, seller_state,
       CAST(rev AS DOUBLE) / 100 AS total_revenue,
       CAST(total_orders AS BIGINT) AS total_orders,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(s) * ((2 * abs(s) * 1000 + n) // (2 * n)) AS DOUBLE) / 1000 END
           AS avg_review_score
FROM g
ORDER BY avg_review_score DESC NULLS LAST, total_revenue DESC NULLS LAST, seller_id ASC NULLS LAST
LIMIT 20
