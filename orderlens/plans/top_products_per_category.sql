-- Three products with most units (item rows) per category; ties by product id.
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_products)
  WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), u AS (
  SELECT p.product_category_name AS category, i.product_id, count(*) AS units_sold
  FROM i JOIN p USING (product_id) GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY units_sold DESC, product_id) AS category_rank FROM u
)
SELECT category, product_id, CAST(units_sold AS BIGINT) AS units_sold, CAST(category_rank AS BIGINT) AS category_rank
FROM r WHERE category_rank <= 3
ORDER BY category NULLS LAST, category_rank
