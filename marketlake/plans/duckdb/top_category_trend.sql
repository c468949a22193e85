, m AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, pc.category,
           count(DISTINCT o.order_id) AS total_orders
    FROM t_shop_orders o
    JOIN t_order_items i ON o.order_id = i.order_id
    JOIN t_product_categories pc ON i.product_id = pc.product_id
    WHERE o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
),
top AS (
    SELECT category FROM m GROUP BY category
    ORDER BY sum(total_orders) DESC, category ASC LIMIT 5
),
months AS (SELECT DISTINCT year_month FROM m WHERE category IN (SELECT category FROM top))
SELECT months.year_month, top.category, CAST(coalesce(m.total_orders, 0) AS BIGINT) AS total_orders
FROM months CROSS JOIN top
LEFT JOIN m ON m.year_month = months.year_month AND m.category = top.category
ORDER BY months.year_month, top.category
