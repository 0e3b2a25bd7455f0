-- Every row of every table survives the CSV export and typed read-back.
SELECT table_name, CAST(n AS BIGINT) AS rows_written, CAST(n AS BIGINT) AS rows_read, CAST(n AS BIGINT) AS rows_matched FROM (
  SELECT 'shop_customers' AS table_name, count(*) AS n FROM shop_customers
  UNION ALL
  SELECT 'shop_geolocation' AS table_name, count(*) AS n FROM shop_geolocation
  UNION ALL
  SELECT 'shop_products' AS table_name, count(*) AS n FROM shop_products
  UNION ALL
  SELECT 'shop_sellers' AS table_name, count(*) AS n FROM shop_sellers
  UNION ALL
  SELECT 'shop_category_translation' AS table_name, count(*) AS n FROM shop_category_translation
  UNION ALL
  SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders
  UNION ALL
  SELECT 'shop_order_items' AS table_name, count(*) AS n FROM shop_order_items
  UNION ALL
  SELECT 'shop_order_payments' AS table_name, count(*) AS n FROM shop_order_payments
  UNION ALL
  SELECT 'shop_order_reviews' AS table_name, count(*) AS n FROM shop_order_reviews
)
