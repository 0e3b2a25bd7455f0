-- Late share of delivered orders per (seller state, customer state) route; an order counts once
-- per distinct seller state among its items' known sellers.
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
), st AS (SELECT DISTINCT i.order_id, s.seller_state FROM i JOIN s USING (seller_id)), g AS (
  SELECT st.seller_state, c.customer_state, count(*) AS delivered_orders,
         count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders
  FROM st JOIN o USING (order_id) JOIN c USING (customer_id)
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL GROUP BY 1, 2
)
SELECT seller_state, customer_state, CAST(delivered_orders AS BIGINT) AS delivered_orders,
       CAST(late_orders AS BIGINT) AS late_orders,
       CAST(((2000 * late_orders + delivered_orders) // (2 * delivered_orders)) * 0.1 AS DECIMAL(4, 1)) AS late_pct
FROM g
