-- Valid orders whose lifecycle timestamps run backwards, per rule.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)
SELECT rule_name, CAST(violating_orders AS BIGINT) AS violating_orders FROM (
  SELECT 'approved_before_purchase' AS rule_name, count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS violating_orders FROM o
  UNION ALL SELECT 'carrier_before_approval', count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at) FROM o
  UNION ALL SELECT 'delivered_before_purchase', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM o
  UNION ALL SELECT 'delivered_before_carrier', count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) FROM o
  UNION ALL SELECT 'estimate_before_purchase', count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp) FROM o
)
