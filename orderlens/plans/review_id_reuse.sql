-- Review ids attached to two or more distinct orders.
SELECT review_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS rows
FROM shop_order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2
