-- Merchandise value and freight per purchase month over effective orders.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS units, CAST(sum(i.price) AS DECIMAL(22, 2)) AS goods_value,
       CAST(sum(i.freight_value) AS DECIMAL(22, 2)) AS freight_value
FROM o JOIN i USING (order_id)
WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')
GROUP BY 1
