-- Late share of delivered orders per customer state, states with more than
-- 100 delivered orders; tenths of a percent rounded half away from zero.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), g AS (
  SELECT c.customer_state AS state, count(*) AS delivered_orders,
         count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders
  FROM o JOIN c USING (customer_id)
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  GROUP BY 1
)
SELECT state, CAST(delivered_orders AS BIGINT) AS delivered_orders, CAST(late_orders AS BIGINT) AS late_orders,
       CAST(((2000 * late_orders + delivered_orders) // (2 * delivered_orders)) * 0.1 AS DECIMAL(4, 1)) AS late_pct
FROM g WHERE delivered_orders > 100
ORDER BY late_pct DESC, state
