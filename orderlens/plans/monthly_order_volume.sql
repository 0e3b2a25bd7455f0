-- Valid orders per purchase month: all, effective and delivered.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')) AS BIGINT) AS effective_orders,
       CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered_orders
FROM o GROUP BY 1
