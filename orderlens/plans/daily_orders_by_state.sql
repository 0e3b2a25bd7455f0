-- Effective orders and value per purchase day and customer state.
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
)
SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, c.customer_state AS state, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(v.value), 0) AS DECIMAL(22, 2)) AS value
FROM o JOIN c USING (customer_id) LEFT JOIN v USING (order_id)
WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered') GROUP BY 1, 2
