-- Per review creation day: distinct review rows, scored ones, and their mean score.
WITH r AS (SELECT DISTINCT * FROM shop_order_reviews)
SELECT CAST(review_creation_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(review_score) AS BIGINT) AS scored, avg(review_score) AS mean_score
FROM r GROUP BY 1
