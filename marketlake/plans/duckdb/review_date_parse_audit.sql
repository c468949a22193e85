-- Reads raw order_reviews.
, v AS (
    SELECT 'review_creation_date' AS column_name, review_creation_date AS v FROM order_reviews
    UNION ALL
    SELECT 'review_answer_timestamp', review_answer_timestamp FROM order_reviews
)
SELECT column_name,
       CASE WHEN v IS NULL THEN 'null'
            WHEN coalesce(try_strptime(v, '%Y-%m-%d %H:%M:%S'), try_strptime(v, '%Y-%m-%d'),
                          try_strptime(v, '%Y-%m-%dT%H:%M:%S')) IS NOT NULL THEN 'parsed'
            ELSE 'unreadable' END AS outcome,
       CAST(count(*) AS BIGINT) AS value_count
FROM v GROUP BY 1, 2
