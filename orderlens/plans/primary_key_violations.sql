-- Repeated or null one-column keys, with rows and distinct whole rows per key.
WITH k AS (
  SELECT 'shop_orders' AS table_name, order_id AS key_value, count(*) AS row_count,
         count(DISTINCT (order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
                         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)) AS distinct_rows
  FROM shop_orders GROUP BY order_id
  UNION ALL
  SELECT 'shop_customers', customer_id, count(*),
         count(DISTINCT (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
  FROM shop_customers GROUP BY customer_id
  UNION ALL
  SELECT 'shop_products', product_id, count(*),
         count(DISTINCT (product_id, product_category_name, product_name_lenght, product_description_lenght,
                         product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm))
  FROM shop_products GROUP BY product_id
  UNION ALL
  SELECT 'shop_sellers', seller_id, count(*),
         count(DISTINCT (seller_id, seller_zip_code_prefix, seller_city, seller_state))
  FROM shop_sellers GROUP BY seller_id
  UNION ALL
  SELECT 'shop_category_translation', product_category_name, count(*),
         count(DISTINCT (product_category_name, product_category_name_english))
  FROM shop_category_translation GROUP BY product_category_name
)
SELECT table_name, key_value, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM k WHERE row_count > 1 OR key_value IS NULL
