-- Late share of delivered orders per category; an order counts once per distinct category.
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
), oc AS (SELECT DISTINCT i.order_id, p.product_category_name AS category FROM i JOIN p USING (product_id)), g AS (
  SELECT oc.category, count(*) AS delivered_orders, count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders
  FROM oc JOIN o USING (order_id) WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL GROUP BY 1
)
SELECT category, CAST(delivered_orders AS BIGINT) AS delivered_orders, CAST(late_orders AS BIGINT) AS late_orders,
       CAST(((2000 * late_orders + delivered_orders) // (2 * delivered_orders)) * 0.1 AS DECIMAL(4, 1)) AS late_pct
FROM g
