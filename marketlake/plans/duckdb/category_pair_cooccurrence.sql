, oc AS (
    SELECT DISTINCT i.order_id, pc.category
    FROM t_order_items i JOIN t_product_categories pc ON i.product_id = pc.product_id
)
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2
