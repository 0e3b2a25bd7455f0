-- Units, orders and exact mean freight per (seller state, customer state).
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
), s AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_sellers)
  WHERE seller_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
), g AS (
  SELECT s.seller_state, c.customer_state, count(*) AS units, count(DISTINCT i.order_id) AS orders,
         CAST(sum(i.freight_value) * 100 AS HUGEINT) AS cents, count(i.freight_value) AS priced
  FROM i JOIN o USING (order_id) JOIN c USING (customer_id) JOIN s USING (seller_id) GROUP BY 1, 2
)
SELECT seller_state, customer_state, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       CAST(CASE WHEN priced = 0 THEN NULL ELSE sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) * 0.01 END
            AS DECIMAL(18, 2)) AS mean_freight
FROM g
