-- Per seller: valid orders handed to the carrier, and those handed over after the
-- earliest shipping limit of the seller's items in the order.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), s AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_sellers)
  WHERE seller_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
), l AS (SELECT seller_id, order_id, min(shipping_limit_date) AS lim FROM i GROUP BY 1, 2), g AS (
  SELECT l.seller_id, s.seller_state, count(*) AS handed_orders,
         count(*) FILTER (WHERE o.order_delivered_carrier_date > l.lim) AS late_handoffs
  FROM l JOIN o USING (order_id) JOIN s USING (seller_id)
  WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY 1, 2
)
SELECT seller_id, seller_state, CAST(handed_orders AS BIGINT) AS handed_orders, CAST(late_handoffs AS BIGINT) AS late_handoffs,
       CAST(((20000 * late_handoffs + handed_orders) // (2 * handed_orders)) * 0.01 AS DECIMAL(5, 2)) AS late_pct
FROM g
