, g AS (
    SELECT c.customer_state,
           sum(CAST(round(p.payment_value * 100) AS BIGINT)) AS n,
           count(p.payment_value) * 100 AS d,
           count(DISTINCT o.order_id) AS total_orders
    FROM t_shop_orders o
    JOIN t_customers c ON o.customer_id = c.customer_id
    JOIN t_order_payments p ON o.order_id = p.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY c.customer_state
)
SELECT customer_state,
       CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DOUBLE) / 100 AS avg_ticket,
       CAST(total_orders AS BIGINT) AS total_orders
FROM g
ORDER BY avg_ticket DESC NULLS LAST, customer_state ASC NULLS LAST
LIMIT 10
