-- Least-squares line of freight value against product weight over valid items of known
-- products, from exact sums: centred products are formed exactly and divided once.
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_products)
  WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), s AS (
  SELECT CAST(count(*) AS DECIMAL(38, 4)) AS n,
         CAST(sum(CAST(p.product_weight_g AS BIGINT)) AS DECIMAL(38, 4)) AS sx,
         CAST(sum(i.freight_value) AS DECIMAL(38, 4)) AS sy,
         CAST(sum(CAST(p.product_weight_g AS HUGEINT) * p.product_weight_g) AS DECIMAL(38, 4)) AS sxx,
         CAST(sum(p.product_weight_g * i.freight_value) AS DECIMAL(38, 4)) AS sxy,
         CAST(sum(i.freight_value * i.freight_value) AS DECIMAL(38, 4)) AS syy
  FROM i JOIN p USING (product_id) WHERE i.freight_value IS NOT NULL AND p.product_weight_g IS NOT NULL
), c AS (
  SELECT n, sx, sy, CAST(n * sxy - sx * sy AS DOUBLE) AS cxy, CAST(n * sxx - sx * sx AS DOUBLE) AS cxx,
         CAST(n * syy - sy * sy AS DOUBLE) AS cyy
  FROM s
)
SELECT CAST(n AS BIGINT) AS n, (CAST(sy AS DOUBLE) - cxy / cxx * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE) AS intercept,
       cxy / cxx AS slope, cxy * cxy / (cxx * cyy) AS r2
FROM c
