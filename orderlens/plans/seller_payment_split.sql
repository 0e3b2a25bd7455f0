-- Payments of each order divided among its sellers by largest remainder, in whole cents.
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_payments)
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1
), paid AS (
  SELECT order_id, CAST(sum(payment_value) * 100 AS HUGEINT) AS cents FROM p GROUP BY 1
), s AS (
  SELECT order_id, seller_id, CAST(coalesce(sum(price + freight_value), 0) * 100 AS HUGEINT) AS value FROM i GROUP BY 1, 2
), w AS (
  SELECT *, CASE WHEN sum(value) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE value END AS weight FROM s
), t AS (
  SELECT *, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS weights FROM w
), f AS (
  SELECT paid.order_id, paid.cents, t.seller_id, t.value, paid.cents * t.weight // t.weights AS part, paid.cents * t.weight % t.weights AS lost
  FROM paid LEFT JOIN t USING (order_id)
)
SELECT order_id, seller_id, CAST(coalesce(value, 0) * 0.01 AS DECIMAL(22, 2)) AS seller_value,
       CAST(CASE WHEN value IS NULL THEN cents ELSE part + CASE WHEN
         row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, seller_id) <= cents - sum(part) OVER (PARTITION BY order_id)
         THEN 1 ELSE 0 END END * 0.01 AS DECIMAL(22, 2)) AS paid_share
FROM f
