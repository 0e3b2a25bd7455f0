-- Valid orders whose valid payments differ from the value of their valid items.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), pay AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_payments)
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1
), iv AS (
  SELECT order_id, sum(price + freight_value) AS v FROM i WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1
), pv AS (SELECT order_id, sum(payment_value) AS v FROM pay GROUP BY 1), x AS (
  SELECT o.order_id, CAST(coalesce(iv.v, 0) AS DECIMAL(22, 2)) AS items_value, CAST(coalesce(pv.v, 0) AS DECIMAL(22, 2)) AS paid_value
  FROM o LEFT JOIN iv USING (order_id) LEFT JOIN pv USING (order_id)
)
SELECT order_id, items_value, paid_value, CAST(paid_value - items_value AS DECIMAL(22, 2)) AS difference
FROM x WHERE items_value <> paid_value
