-- Item and payment key pairs that are partly null or shared by several rows.
WITH k AS (
  SELECT 'shop_order_items' AS table_name, order_id, order_item_id AS seq, count(*) AS row_count,
         count(DISTINCT (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)) AS distinct_rows
  FROM shop_order_items GROUP BY order_id, order_item_id
  UNION ALL
  SELECT 'shop_order_payments', order_id, payment_sequential, count(*),
         count(DISTINCT (order_id, payment_sequential, payment_type, payment_installments, payment_value))
  FROM shop_order_payments GROUP BY order_id, payment_sequential
)
SELECT table_name, order_id, CAST(seq AS INTEGER) AS seq, CAST(row_count AS BIGINT) AS row_count,
       CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM k WHERE row_count > 1 OR order_id IS NULL OR seq IS NULL
