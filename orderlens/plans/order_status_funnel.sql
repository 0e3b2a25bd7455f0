-- Per status: valid orders reaching approval, carrier hand-off and delivery.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)
SELECT order_status, CAST(count(*) AS BIGINT) AS orders, CAST(count(order_approved_at) AS BIGINT) AS approved,
       CAST(count(order_delivered_carrier_date) AS BIGINT) AS handed_to_carrier,
       CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered_to_customer
FROM o GROUP BY 1
