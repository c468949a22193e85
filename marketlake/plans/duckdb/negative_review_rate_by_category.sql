, g AS (
    SELECT pc.category,
           count(*) AS total_reviews,
           count(*) FILTER (WHERE r.review_score <= 2) AS negative_reviews
    FROM t_order_reviews r
    JOIN t_order_items i ON r.order_id = i.order_id
    JOIN t_product_categories pc ON i.product_id = pc.product_id
    GROUP BY pc.category
    HAVING count(*) >= 30
)
SELECT category,
       CAST(total_reviews AS BIGINT) AS total_reviews,
       CAST(negative_reviews AS BIGINT) AS negative_reviews,
       CAST((2 * negative_reviews * 100 * 100 + total_reviews) // (2 * total_reviews) AS DOUBLE) / 100
           AS negative_rate_pct
FROM g
ORDER BY negative_rate_pct DESC NULLS LAST, category ASC NULLS LAST
LIMIT 15
