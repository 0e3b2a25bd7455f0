-- Valid orders per ISO weekday (1 = Monday) and hour of purchase.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders
FROM o GROUP BY 1, 2
