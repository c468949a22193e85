, k AS (
    SELECT CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month, pc.category, o.order_id
    FROM t_shop_orders o
    JOIN t_order_items i ON o.order_id = i.order_id
    JOIN t_product_categories pc ON i.product_id = pc.product_id
    WHERE o.order_purchase_timestamp IS NOT NULL
), m AS (SELECT month, category, count(DISTINCT order_id) AS orders FROM k GROUP BY 1, 2),
c AS (SELECT category, count(DISTINCT order_id) AS total FROM k GROUP BY 1)
SELECT m.month, m.category, CAST(m.orders AS BIGINT) AS orders,
       CAST((2 * m.orders * 100 * 100 + c.total) // (2 * c.total) AS DOUBLE) / 100 AS share_of_category_pct
FROM m JOIN c ON m.category = c.category
ORDER BY m.month, orders DESC, m.category
