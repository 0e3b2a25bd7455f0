-- Effective orders by value band, with shares of orders and of value.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), v AS (
  SELECT order_id, sum(price + freight_value) AS value FROM i
  WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1
), b AS (
  SELECT CASE WHEN value < 50 THEN '<50' WHEN value < 100 THEN '50-100' WHEN value < 200 THEN '100-200'
              WHEN value < 500 THEN '200-500' ELSE '500+' END AS band,
         count(*) AS orders, sum(value) AS value
  FROM o JOIN v USING (order_id) WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered') GROUP BY 1
), tot AS (SELECT sum(orders) AS orders, CAST(sum(value) * 100 AS HUGEINT) AS cents FROM b)
SELECT band, CAST(b.orders AS BIGINT) AS orders, CAST(b.value AS DECIMAL(22, 2)) AS value,
       CAST(((2000 * b.orders + tot.orders) // (2 * tot.orders)) * 0.1 AS DECIMAL(4, 1)) AS orders_pct,
       CAST(((2000 * CAST(b.value * 100 AS HUGEINT) + tot.cents) // (2 * tot.cents)) * 0.1 AS DECIMAL(4, 1)) AS value_pct
FROM b, tot
