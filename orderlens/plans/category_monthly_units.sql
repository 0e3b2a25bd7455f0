-- Units and distinct orders per category and purchase month, effective orders.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_products)
  WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
)
SELECT p.product_category_name AS category, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS units, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM i JOIN o USING (order_id) JOIN p USING (product_id)
WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')
GROUP BY 1, 2
