, g AS (
    SELECT order_status, count(DISTINCT order_id) AS total_orders, count(*) AS total_rows
    FROM t_shop_orders GROUP BY 1
), tot AS (SELECT count(DISTINCT order_id) AS n FROM t_shop_orders)
SELECT order_status, CAST(total_orders AS BIGINT) AS total_orders, CAST(total_rows AS BIGINT) AS total_rows,
       CAST((2 * total_orders * 100 * 100 + n) // (2 * n) AS DOUBLE) / 100 AS share_pct
FROM g, tot ORDER BY total_orders DESC, order_status ASC NULLS LAST
