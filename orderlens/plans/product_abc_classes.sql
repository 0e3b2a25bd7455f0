-- Every product's goods value over effective orders, the value of better-selling products, and its class.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), s AS (
  SELECT i.product_id, sum(i.price) AS sold FROM i JOIN o USING (order_id)
  WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered') GROUP BY 1
), p AS (
  SELECT product_id, coalesce(sold, 0) AS goods_value FROM shop_products LEFT JOIN s USING (product_id)
), a AS (
  SELECT *, sum(goods_value) OVER () AS total,
         coalesce(sum(goods_value) OVER (ORDER BY goods_value DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS value_above
  FROM p
)
SELECT product_id, CAST(goods_value AS DECIMAL(22, 2)) AS goods_value, CAST(value_above AS DECIMAL(22, 2)) AS value_above,
       CASE WHEN value_above * 100 < total * 80 THEN 'A' WHEN value_above * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM a
