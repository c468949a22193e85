, bought AS (
    SELECT order_id, CAST(min(order_purchase_timestamp) AS DATE) AS day FROM t_shop_orders
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
), orders AS (
    SELECT DISTINCT c.customer_unique_id AS buyer, b.order_id, b.day
    FROM t_shop_orders o JOIN t_customers c ON o.customer_id = c.customer_id JOIN bought b ON o.order_id = b.order_id
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY buyer ORDER BY day, order_id) AS nth FROM orders
), times AS (
    SELECT f.buyer, s.day IS NOT NULL AS returned,
           coalesce(s.day, (SELECT max(day) FROM orders)) - f.day AS days
    FROM placed f LEFT JOIN placed s ON f.buyer = s.buyer AND s.nth = 2
    WHERE f.nth = 1
), curve AS (
    SELECT d.days, count(*) AS at_risk, count(*) FILTER (WHERE t.returned AND t.days = d.days) AS returned
    FROM (SELECT DISTINCT days FROM times WHERE returned) d JOIN times t ON t.days >= d.days
    GROUP BY 1
)
SELECT CAST(a.days AS INTEGER) AS days, a.at_risk, a.returned,
       1 - (SELECT product(1 - b.returned / b.at_risk) FROM curve b WHERE b.days <= a.days) AS share_returned
FROM curve a
