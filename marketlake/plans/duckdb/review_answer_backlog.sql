, r AS (
    SELECT CAST(review_creation_date AS DATE) AS c, CAST(review_answer_timestamp AS DATE) AS a
    FROM t_order_reviews
    WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
      AND CAST(review_answer_timestamp AS DATE) >= CAST(review_creation_date AS DATE)
), days AS (
    SELECT CAST(unnest(generate_series((SELECT min(c) FROM r), (SELECT max(a) FROM r), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT days.day,
       CAST((SELECT count(*) FROM r WHERE r.c = days.day) AS BIGINT) AS created,
       CAST((SELECT count(*) FROM r WHERE r.a = days.day) AS BIGINT) AS answered,
       CAST((SELECT count(*) FROM r WHERE r.c <= days.day AND r.a > days.day) AS BIGINT) AS open_reviews
FROM days ORDER BY days.day
