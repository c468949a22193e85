, m AS (
    SELECT order_id, strftime(min(order_purchase_timestamp), '%Y-%m') AS year_month
    FROM t_shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT i.seller_id, m.year_month, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(sum(CAST(round(i.price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST(sum(CAST(round(i.freight_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS freight
FROM t_order_items i JOIN m ON i.order_id = m.order_id
GROUP BY 1, 2
