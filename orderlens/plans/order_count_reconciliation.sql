-- Valid orders, and distinct order ids among valid items and valid payments.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_payments)
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM o) AS orders_total,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM i) AS orders_with_items,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM p) AS orders_with_payments
