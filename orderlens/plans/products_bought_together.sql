-- Pairs of products in the same order, with the lift over independent purchases.
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), h AS (
  SELECT DISTINCT order_id, product_id FROM i
), c AS (
  SELECT product_id, count(*) AS n FROM h GROUP BY 1
), p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
), t AS (SELECT count(DISTINCT order_id) AS n FROM i)
SELECT product_a, product_b, CAST(p.n AS BIGINT) AS orders_together, CAST(ca.n AS BIGINT) AS orders_a, CAST(cb.n AS BIGINT) AS orders_b,
       CAST(p.n AS DOUBLE) * t.n / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b, t
