SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, pc.category,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM t_shop_orders o
JOIN t_order_items i ON o.order_id = i.order_id
JOIN t_product_categories pc ON i.product_id = pc.product_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
ORDER BY year_month ASC, total_orders DESC, category ASC
