-- Rows, distinct whole rows and repeated rows per table.
WITH v AS (
  SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows
  UNION ALL
  SELECT 'shop_geolocation' AS table_name, (SELECT count(*) FROM shop_geolocation) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_geolocation)) AS distinct_rows
  UNION ALL
  SELECT 'shop_products' AS table_name, (SELECT count(*) FROM shop_products) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS distinct_rows
  UNION ALL
  SELECT 'shop_sellers' AS table_name, (SELECT count(*) FROM shop_sellers) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS distinct_rows
  UNION ALL
  SELECT 'shop_category_translation' AS table_name, (SELECT count(*) FROM shop_category_translation) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_category_translation)) AS distinct_rows
  UNION ALL
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows
  UNION ALL
  SELECT 'shop_order_items' AS table_name, (SELECT count(*) FROM shop_order_items) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_items)) AS distinct_rows
  UNION ALL
  SELECT 'shop_order_payments' AS table_name, (SELECT count(*) FROM shop_order_payments) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_payments)) AS distinct_rows
  UNION ALL
  SELECT 'shop_order_reviews' AS table_name, (SELECT count(*) FROM shop_order_reviews) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_reviews)) AS distinct_rows
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(row_count - distinct_rows AS BIGINT) AS repeated_rows FROM v
