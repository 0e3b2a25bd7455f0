-- Valid orders by number of valid item rows (0 when none), with share of orders.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), n AS (
  SELECT o.order_id, count(i.order_id) AS units FROM o LEFT JOIN i USING (order_id) GROUP BY 1
), g AS (SELECT units, count(*) AS orders FROM n GROUP BY 1), tot AS (SELECT sum(orders) AS total FROM g)
SELECT CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       CAST(((20000 * orders + total) // (2 * total)) * 0.01 AS DECIMAL(5, 2)) AS orders_pct
FROM g, tot
