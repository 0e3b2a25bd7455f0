-- Per status: valid orders and those with no valid item row.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), g AS (
  SELECT order_status, count(*) AS orders,
         count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM i)) AS orders_without_items
  FROM o GROUP BY order_status
)
SELECT order_status, CAST(orders AS BIGINT) AS orders, CAST(orders_without_items AS BIGINT) AS orders_without_items
FROM g WHERE orders_without_items > 0
