, r AS (
    SELECT review_score, epoch(review_answer_timestamp) - epoch(review_creation_date) AS s
    FROM t_order_reviews
    WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
), g AS (
    SELECT review_score, count(*) AS reviews, CAST(sum(s) AS BIGINT) AS ss, max(s) AS mx,
           count(*) FILTER (WHERE s <= 72 * 3600) AS in72
    FROM r GROUP BY 1
)
SELECT review_score, CAST(reviews AS BIGINT) AS reviews,
       CAST(sign(ss) * ((2 * abs(ss) * 100 + reviews * 3600) // (2 * reviews * 3600)) AS DOUBLE) / 100 AS avg_hours,
       CAST(mx AS DOUBLE) / 3600 AS max_hours,
       CAST((2 * in72 * 100 * 100 + reviews) // (2 * reviews) AS DOUBLE) / 100 AS share_within_72h_pct
FROM g
