-- Each customer state's share of effective orders and their value (2 places).
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), v AS (
  SELECT order_id, sum(price + freight_value) AS value FROM i
  WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1
), g AS (
  SELECT c.customer_state AS state, count(*) AS orders, coalesce(sum(v.value), 0) AS value
  FROM o JOIN c USING (customer_id) LEFT JOIN v USING (order_id)
  WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered') GROUP BY 1
), tot AS (SELECT sum(orders) AS orders, CAST(sum(value) * 100 AS HUGEINT) AS cents FROM g)
SELECT state, CAST(g.orders AS BIGINT) AS orders, CAST(g.value AS DECIMAL(22, 2)) AS value,
       CAST(((20000 * g.orders + tot.orders) // (2 * tot.orders)) * 0.01 AS DECIMAL(5, 2)) AS orders_pct,
       CAST(CASE WHEN tot.cents = 0 THEN NULL
                 ELSE ((20000 * CAST(g.value * 100 AS HUGEINT) + tot.cents) // (2 * tot.cents)) * 0.01 END
            AS DECIMAL(5, 2)) AS value_pct
FROM g, tot
