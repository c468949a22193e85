, bought AS (
    SELECT order_id, min(order_purchase_timestamp) AS at FROM t_shop_orders
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
), sold AS (
    SELECT DISTINCT order_id, seller_id FROM t_order_items
), rated AS (
    SELECT s.seller_id, r.review_score, r.review_creation_date AS at
    FROM (SELECT DISTINCT * FROM t_order_reviews) r JOIN sold s ON r.order_id = s.order_id
    WHERE r.review_score IS NOT NULL AND r.review_creation_date IS NOT NULL
), placed AS (
    SELECT s.order_id, s.seller_id, b.at FROM sold s JOIN bought b ON s.order_id = b.order_id
), orders_before AS (
    SELECT p.order_id, p.seller_id, count(q.order_id) AS n
    FROM placed p LEFT JOIN placed q ON p.seller_id = q.seller_id AND q.at < p.at GROUP BY 1, 2
), reviews_before AS (
    SELECT p.order_id, p.seller_id, count(r.at) AS n, avg(r.review_score) AS mean_score
    FROM placed p LEFT JOIN rated r ON p.seller_id = r.seller_id AND r.at < p.at GROUP BY 1, 2
)
SELECT p.order_id, p.seller_id, p.at AS purchased_at, o.n AS earlier_orders, r.n AS earlier_reviews, r.mean_score
FROM placed p
JOIN orders_before o ON p.order_id = o.order_id AND p.seller_id = o.seller_id
JOIN reviews_before r ON p.order_id = r.order_id AND p.seller_id = r.seller_id
