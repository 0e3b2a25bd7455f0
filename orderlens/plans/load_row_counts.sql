-- Rows of each table as delivered.
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
  UNION ALL
  SELECT 'shop_geolocation' AS table_name, count(*) AS row_count FROM shop_geolocation
  UNION ALL
  SELECT 'shop_products' AS table_name, count(*) AS row_count FROM shop_products
  UNION ALL
  SELECT 'shop_sellers' AS table_name, count(*) AS row_count FROM shop_sellers
  UNION ALL
  SELECT 'shop_category_translation' AS table_name, count(*) AS row_count FROM shop_category_translation
  UNION ALL
  SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
  UNION ALL
  SELECT 'shop_order_items' AS table_name, count(*) AS row_count FROM shop_order_items
  UNION ALL
  SELECT 'shop_order_payments' AS table_name, count(*) AS row_count FROM shop_order_payments
  UNION ALL
  SELECT 'shop_order_reviews' AS table_name, count(*) AS row_count FROM shop_order_reviews
)
