, j AS (
    SELECT i.seller_id, i.price, o.order_id
    FROM t_shop_orders o
    JOIN t_order_items i ON o.order_id = i.order_id
    JOIN t_order_reviews r ON o.order_id = r.order_id
    JOIN t_sellers s ON i.seller_id = s.seller_id
    WHERE o.order_status = 'delivered'
),
g AS (
    SELECT seller_id, sum(CAST(round(price * 100) AS BIGINT)) AS rev
    FROM j GROUP BY seller_id HAVING count(DISTINCT order_id) >= 50
)
SELECT substr(seller_id, 1, 12) AS seller_label, CAST(rev AS DOUBLE) / 100 AS total_revenue
FROM g ORDER BY total_revenue DESC NULLS LAST, seller_id ASC NULLS LAST LIMIT 20
