-- Delivered units sold within the buyer's state or across states, with mean delivery days.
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
)
SELECT s.seller_state = c.customer_state AS same_state, CAST(count(*) AS BIGINT) AS units,
       sum(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date)) / count(*) / 86400000000.0 AS mean_days
FROM i JOIN o USING (order_id) JOIN c USING (customer_id) JOIN s USING (seller_id)
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
GROUP BY 1
