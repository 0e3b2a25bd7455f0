-- Per review score: answered distinct reviews, mean and longest hours to answer.
WITH r AS (SELECT DISTINCT * FROM shop_order_reviews)
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews,
       sum(date_diff('microsecond', review_creation_date, review_answer_timestamp)) / count(*) / 3600000000.0 AS mean_hours,
       max(date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0) AS max_hours
FROM r WHERE review_answer_timestamp IS NOT NULL GROUP BY 1
