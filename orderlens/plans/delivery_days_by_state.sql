-- Delivery days per customer state: mean, min, max, and mean days past the estimate.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT c.customer_state AS state, CAST(count(*) AS BIGINT) AS delivered_orders,
       sum(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date)) / count(*) / 86400000000.0 AS mean_days,
       min(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS min_days,
       max(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS max_days,
       sum(date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date))
         / count(o.order_estimated_delivery_date) / 86400000000.0 AS mean_days_late_vs_estimate
FROM o JOIN c USING (customer_id) WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL GROUP BY 1
