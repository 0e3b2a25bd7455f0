-- Mean score of distinct scored reviews per category bought in the reviewed order.
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_products)
  WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), r AS (SELECT DISTINCT * FROM shop_order_reviews), oc AS (SELECT DISTINCT i.order_id, p.product_category_name AS category FROM i JOIN p USING (product_id))
SELECT oc.category, CAST(count(*) AS BIGINT) AS reviews, avg(r.review_score) AS mean_score
FROM r JOIN oc USING (order_id) WHERE r.review_score IS NOT NULL GROUP BY 1
