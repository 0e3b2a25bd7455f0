-- Three categories with most units bought in each customer state (any status).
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
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_products)
  WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), g AS (
  SELECT c.customer_state AS state, p.product_category_name AS category, count(*) AS units
  FROM i JOIN o USING (order_id) JOIN c USING (customer_id) JOIN p USING (product_id) GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY units DESC, category ASC NULLS LAST) AS state_rank FROM g
)
SELECT state, category, CAST(units AS BIGINT) AS units, CAST(state_rank AS BIGINT) AS state_rank
FROM r WHERE state_rank <= 3
