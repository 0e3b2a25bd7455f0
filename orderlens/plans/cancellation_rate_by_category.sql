-- Share of units per category whose order was canceled or unavailable.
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
), g AS (
  SELECT p.product_category_name AS category, count(*) AS units,
         count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS lost_units
  FROM i JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY 1
)
SELECT category, CAST(units AS BIGINT) AS units, CAST(lost_units AS BIGINT) AS lost_units,
       CAST(((20000 * lost_units + units) // (2 * units)) * 0.01 AS DECIMAL(5, 2)) AS lost_pct
FROM g
