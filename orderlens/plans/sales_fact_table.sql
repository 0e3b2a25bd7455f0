-- One row per valid item of a valid order, with its buyer, product, category label and seller.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
)
SELECT i.order_id, i.order_item_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, o.order_purchase_timestamp, o.order_status,
       CASE WHEN o.order_status = 'delivered' THEN o.order_delivered_customer_date > o.order_estimated_delivery_date END AS late,
       c.customer_unique_id, c.customer_city, c.customer_state, i.product_id, p.product_category_name AS category,
       t.product_category_name_english AS category_english, i.seller_id, s.seller_city, s.seller_state, i.price, i.freight_value
FROM i JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN shop_products p ON p.product_id = i.product_id
LEFT JOIN shop_category_translation t ON t.product_category_name = p.product_category_name LEFT JOIN shop_sellers s ON s.seller_id = i.seller_id
