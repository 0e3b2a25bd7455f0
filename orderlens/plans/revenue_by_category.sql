-- Units, orders and goods value per category with share of all goods value.
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_products)
  WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), t AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_category_translation)
  WHERE product_category_name IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_category_name) = 1
), g AS (
  SELECT p.product_category_name AS category, count(*) AS units, count(DISTINCT i.order_id) AS orders,
         sum(i.price) AS goods_value
  FROM i JOIN p USING (product_id) GROUP BY 1
), tot AS (SELECT CAST(sum(goods_value) * 100 AS HUGEINT) AS cents FROM g)
SELECT g.category, t.product_category_name_english AS category_english, CAST(units AS BIGINT) AS units,
       CAST(orders AS BIGINT) AS orders, CAST(goods_value AS DECIMAL(22, 2)) AS goods_value,
       CAST(CASE WHEN tot.cents = 0 THEN NULL
                 ELSE ((20000 * CAST(goods_value * 100 AS HUGEINT) + tot.cents) // (2 * tot.cents)) * 0.01 END
            AS DECIMAL(5, 2)) AS share_pct
FROM g LEFT JOIN t ON t.product_category_name = g.category, tot
