-- Categories used by products but not translated, and translations no product uses.
WITH used AS (
  SELECT product_category_name AS category, count(*) AS products
  FROM shop_products WHERE product_category_name IS NOT NULL GROUP BY 1
)
SELECT category, 'untranslated' AS kind, CAST(products AS BIGINT) AS products FROM used
WHERE category NOT IN (SELECT product_category_name FROM shop_category_translation WHERE product_category_name IS NOT NULL)
UNION ALL
SELECT product_category_name, 'unused', CAST(0 AS BIGINT) FROM shop_category_translation
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT category FROM used)
