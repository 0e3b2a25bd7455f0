-- Text values longer than their declared limit after trailing blanks are cut.
WITH v AS (
  SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(customer_id))) AS max_length
  FROM shop_customers WHERE length(rtrim(customer_id)) > 50
  UNION ALL
  SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(customer_unique_id))) AS max_length
  FROM shop_customers WHERE length(rtrim(customer_unique_id)) > 50
  UNION ALL
  SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 10 AS lim, count(*) AS violating_rows, max(length(rtrim(customer_zip_code_prefix))) AS max_length
  FROM shop_customers WHERE length(rtrim(customer_zip_code_prefix)) > 10
  UNION ALL
  SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, 100 AS lim, count(*) AS violating_rows, max(length(rtrim(customer_city))) AS max_length
  FROM shop_customers WHERE length(rtrim(customer_city)) > 100
  UNION ALL
  SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, 2 AS lim, count(*) AS violating_rows, max(length(rtrim(customer_state))) AS max_length
  FROM shop_customers WHERE length(rtrim(customer_state)) > 2
  UNION ALL
  SELECT 'shop_geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 10 AS lim, count(*) AS violating_rows, max(length(rtrim(geolocation_zip_code_prefix))) AS max_length
  FROM shop_geolocation WHERE length(rtrim(geolocation_zip_code_prefix)) > 10
  UNION ALL
  SELECT 'shop_geolocation' AS table_name, 'geolocation_city' AS column_name, 100 AS lim, count(*) AS violating_rows, max(length(rtrim(geolocation_city))) AS max_length
  FROM shop_geolocation WHERE length(rtrim(geolocation_city)) > 100
  UNION ALL
  SELECT 'shop_geolocation' AS table_name, 'geolocation_state' AS column_name, 2 AS lim, count(*) AS violating_rows, max(length(rtrim(geolocation_state))) AS max_length
  FROM shop_geolocation WHERE length(rtrim(geolocation_state)) > 2
  UNION ALL
  SELECT 'shop_products' AS table_name, 'product_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(product_id))) AS max_length
  FROM shop_products WHERE length(rtrim(product_id)) > 50
  UNION ALL
  SELECT 'shop_products' AS table_name, 'product_category_name' AS column_name, 100 AS lim, count(*) AS violating_rows, max(length(rtrim(product_category_name))) AS max_length
  FROM shop_products WHERE length(rtrim(product_category_name)) > 100
  UNION ALL
  SELECT 'shop_sellers' AS table_name, 'seller_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(seller_id))) AS max_length
  FROM shop_sellers WHERE length(rtrim(seller_id)) > 50
  UNION ALL
  SELECT 'shop_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 10 AS lim, count(*) AS violating_rows, max(length(rtrim(seller_zip_code_prefix))) AS max_length
  FROM shop_sellers WHERE length(rtrim(seller_zip_code_prefix)) > 10
  UNION ALL
  SELECT 'shop_sellers' AS table_name, 'seller_city' AS column_name, 100 AS lim, count(*) AS violating_rows, max(length(rtrim(seller_city))) AS max_length
  FROM shop_sellers WHERE length(rtrim(seller_city)) > 100
  UNION ALL
  SELECT 'shop_sellers' AS table_name, 'seller_state' AS column_name, 2 AS lim, count(*) AS violating_rows, max(length(rtrim(seller_state))) AS max_length
  FROM shop_sellers WHERE length(rtrim(seller_state)) > 2
  UNION ALL
  SELECT 'shop_category_translation' AS table_name, 'product_category_name' AS column_name, 100 AS lim, count(*) AS violating_rows, max(length(rtrim(product_category_name))) AS max_length
  FROM shop_category_translation WHERE length(rtrim(product_category_name)) > 100
  UNION ALL
  SELECT 'shop_category_translation' AS table_name, 'product_category_name_english' AS column_name, 100 AS lim, count(*) AS violating_rows, max(length(rtrim(product_category_name_english))) AS max_length
  FROM shop_category_translation WHERE length(rtrim(product_category_name_english)) > 100
  UNION ALL
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(order_id))) AS max_length
  FROM shop_orders WHERE length(rtrim(order_id)) > 50
  UNION ALL
  SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(customer_id))) AS max_length
  FROM shop_orders WHERE length(rtrim(customer_id)) > 50
  UNION ALL
  SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 20 AS lim, count(*) AS violating_rows, max(length(rtrim(order_status))) AS max_length
  FROM shop_orders WHERE length(rtrim(order_status)) > 20
  UNION ALL
  SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(order_id))) AS max_length
  FROM shop_order_items WHERE length(rtrim(order_id)) > 50
  UNION ALL
  SELECT 'shop_order_items' AS table_name, 'product_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(product_id))) AS max_length
  FROM shop_order_items WHERE length(rtrim(product_id)) > 50
  UNION ALL
  SELECT 'shop_order_items' AS table_name, 'seller_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(seller_id))) AS max_length
  FROM shop_order_items WHERE length(rtrim(seller_id)) > 50
  UNION ALL
  SELECT 'shop_order_payments' AS table_name, 'order_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(order_id))) AS max_length
  FROM shop_order_payments WHERE length(rtrim(order_id)) > 50
  UNION ALL
  SELECT 'shop_order_payments' AS table_name, 'payment_type' AS column_name, 20 AS lim, count(*) AS violating_rows, max(length(rtrim(payment_type))) AS max_length
  FROM shop_order_payments WHERE length(rtrim(payment_type)) > 20
  UNION ALL
  SELECT 'shop_order_reviews' AS table_name, 'review_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(review_id))) AS max_length
  FROM shop_order_reviews WHERE length(rtrim(review_id)) > 50
  UNION ALL
  SELECT 'shop_order_reviews' AS table_name, 'order_id' AS column_name, 50 AS lim, count(*) AS violating_rows, max(length(rtrim(order_id))) AS max_length
  FROM shop_order_reviews WHERE length(rtrim(order_id)) > 50
)
SELECT table_name, column_name, CAST(lim AS INTEGER) AS "limit", CAST(violating_rows AS BIGINT) AS violating_rows,
       CAST(max_length AS INTEGER) AS max_length
FROM v WHERE violating_rows > 0
