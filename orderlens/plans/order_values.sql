-- One row per valid order with items: units, goods, freight and value.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, CAST(count(*) AS BIGINT) AS units,
       CAST(sum(i.price) AS DECIMAL(20, 2)) AS goods_value,
       CAST(sum(i.freight_value) AS DECIMAL(20, 2)) AS freight_total,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(20, 2)) AS order_value
FROM o JOIN i USING (order_id)
GROUP BY o.order_id, o.order_status, o.order_purchase_timestamp
