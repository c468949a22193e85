, g AS (
    SELECT product_id, count(*) AS items, sum(CAST(round(price * 100) AS BIGINT)) AS rev
    FROM t_order_items GROUP BY 1
)
SELECT g.product_id, pc.category, CAST(g.items AS BIGINT) AS items, CAST(g.rev AS DOUBLE) / 100 AS revenue
FROM g LEFT JOIN t_product_categories pc ON g.product_id = pc.product_id
ORDER BY revenue DESC NULLS LAST, g.product_id ASC
LIMIT 20
