-- Freight as a share of price plus freight per customer state, effective orders, priced items.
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
), g AS (
  SELECT c.customer_state AS state, count(DISTINCT o.order_id) AS orders, sum(i.price) AS goods_value,
         sum(i.freight_value) AS freight_value
  FROM i JOIN o USING (order_id) JOIN c USING (customer_id)
  WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered') AND i.price IS NOT NULL AND i.freight_value IS NOT NULL GROUP BY 1
)
SELECT state, CAST(orders AS BIGINT) AS orders, CAST(goods_value AS DECIMAL(22, 2)) AS goods_value,
       CAST(freight_value AS DECIMAL(22, 2)) AS freight_value,
       CAST(CASE WHEN goods_value + freight_value = 0 THEN NULL ELSE
            ((20000 * CAST(freight_value * 100 AS HUGEINT) + CAST((goods_value + freight_value) * 100 AS HUGEINT))
             // (2 * CAST((goods_value + freight_value) * 100 AS HUGEINT))) * 0.01 END AS DECIMAL(5, 2)) AS freight_pct
FROM g
